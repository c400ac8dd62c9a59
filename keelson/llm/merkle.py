"""Document fingerprints as Merkle trees, with built-in column functions alone.

A text is a tree of sections (parted by blank lines), paragraphs (lines) and
pieces (sentences, or 120 characters of longer ones).  Every node is the digest
of the nodes below it, so equal roots mean equal texts, and two versions of a
text differ only along the branches that were edited.  A fingerprint is the
tree written out: the whole root, and the first digits of every other node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


SECTION_ENDS = r"(?<=\n\n)(?=[^\n])"
LINE_ENDS = r"(?<=\n)(?=[^\n])"
PIECES = r"(?s).{1,120}?(?:[.!?]+\s+|\z)|.{120}"

# Texts up to this length also list their words, as a few pieces tell little.
SHORT_TEXT = 500
WORDS = r"\S+"

DIGITS = 8
SECTIONS, PARAGRAPHS, LEAVES, WORD_LIST = 2, 3, 4, 5


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as ``name``.

    Fields are parted by ``|``: the root; each section with its number of
    paragraphs; the paragraphs; the pieces; the words of a short text.  A
    null text counts as an empty one.
    """
    parent = lambda nodes: F.md5(F.concat_ws("", nodes))
    short = lambda node: F.left(node, F.lit(DIGITS))
    listed = lambda nodes: F.array_join(F.transform(nodes, short), " ")
    pieces = lambda line: F.transform(F.regexp_extract_all(line, F.lit(PIECES), F.lit(0)), F.md5)
    content, leaves, lines, sections = (f"{name}_{part}" for part in ("content", "leaves", "lines", "sections"))
    tree = (docs.withColumn(content, F.coalesce(text, F.lit("")))
            .withColumn(leaves, F.transform(F.split(content, SECTION_ENDS),
                                            lambda section: F.transform(F.split(section, LINE_ENDS), pieces)))
            .withColumn(lines, F.transform(leaves, lambda section: F.transform(section, parent)))
            .withColumn(sections, F.transform(lines, parent)))
    words = F.when(F.char_length(content) <= SHORT_TEXT, listed(F.transform(
        F.regexp_extract_all(content, F.lit(WORDS), F.lit(0)), F.md5)))
    with_size = lambda section, i: F.concat(short(section), F.lit("."), F.size(F.get(lines, i)).cast("string"))
    return tree.withColumn(name, F.concat_ws(
        "|", parent(F.col(sections)), F.array_join(F.transform(sections, with_size), " "), listed(F.flatten(lines)),
        listed(F.flatten(F.flatten(leaves))), F.coalesce(words, F.lit("")))).drop(content, leaves, lines, sections)


def _nodes(fingerprint: Column, field: int) -> Column:
    part = F.split_part(fingerprint, F.lit("|"), F.lit(field))
    return F.when(part == "", F.array().cast("array<string>")).otherwise(F.split(part, " "))


def likeness(left: Column, right: Column) -> Column:
    """How much two fingerprints share, from 0 to 1: of their words if both list them, else of their pieces.

    The roots count as one further node, so only equal texts reach 1.
    """
    both_short = ~left.endswith("|") & ~right.endswith("|")
    field = lambda print_: F.when(both_short, _nodes(print_, WORD_LIST)).otherwise(_nodes(print_, LEAVES))
    one, other = F.array_distinct(field(left)), F.array_distinct(field(right))
    shared = 2.0 * F.size(F.array_intersect(one, other)) / (F.size(one) + F.size(other) + 2)
    same = F.split_part(left, F.lit("|"), F.lit(1)) == F.split_part(right, F.lit("|"), F.lit(1))
    return F.when(same, 1.0).otherwise(shared)


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Where a text was edited: (section, paragraph) numbers from 1 of its branches that the earlier text lacks.

    The numbers count from the start of the later text; paragraphs are
    numbered through all sections.
    """
    paragraphs = _nodes(after, PARAGRAPHS)
    size = lambda section: F.split_part(section, F.lit("."), F.lit(2)).cast("int")
    section = F.flatten(F.transform(_nodes(after, SECTIONS), lambda node, i: F.array_repeat(i + 1, size(node))))
    places = F.transform(paragraphs, lambda node, i: F.struct(
        F.get(section, i).alias("section"), (i + 1).alias("paragraph"), node.alias("node")))
    fresh = F.array_except(paragraphs, _nodes(before, PARAGRAPHS))
    return F.transform(F.filter(places, lambda place: F.array_contains(fresh, place["node"])),
                       lambda place: F.struct(place["section"].alias("section"), place["paragraph"].alias("paragraph")))


def with_next(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with values of the next document by doc_id; after the last comes the first.

    ``columns`` names the new columns and where their values come from.
    Rows that share a doc_id follow one another in the order of these values.
    A row without a doc_id has no next one and gets nulls.  The documents are
    dealt out by ranges of doc_id, two for each shuffle partition, and the
    first of each range is also sent to the range before it.
    """
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.select("doc_id").approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    place = F.size(F.filter(F.array(*[F.lit(bound) for bound in sorted(set(bounds))]).cast("array<double>"),
                            lambda bound: bound <= F.col("doc_id")))
    numbered = docs.where("doc_id is not null").withColumn("range", place)
    first, whole = numbered.groupBy("range").agg(F.min("doc_id").alias("first_id")), Window.partitionBy()
    before = F.broadcast(first.select("first_id", F.coalesce(
        F.lag("range").over(whole.orderBy("range")), F.max("range").over(whole)).alias("before")))
    sent = numbered.join(before, F.col("doc_id") == F.col("first_id"), "left").withColumn(
        "sent", F.explode(F.array_compact(F.array(
            F.struct(F.lit(False).alias("guest"), F.col("range")),
            F.when(F.col("before").isNotNull(), F.struct(F.lit(True).alias("guest"), F.col("before").alias("range")))))))
    in_order = Window.partitionBy("sent.range").orderBy("sent.guest", "doc_id", *columns.values())
    found = sent.withColumns({name: F.lead(source).over(in_order) for name, source in columns.items()}).where("not sent.guest")
    alone = docs.where("doc_id is null").withColumns({
        name: F.lit(None).cast(docs.schema[source].dataType) for name, source in columns.items()})
    names = [*docs.columns, *columns]
    return found.select(*names).union(alone.select(*names))


def edit_report(docs: DataFrame) -> DataFrame:
    """How the fingerprint of each document takes an edit, and how it differs from the next document's.

    The edit replaces the last quarter of the characters by as many of the
    start of the next document, or all of it.  Null texts count as empty;
    repeated rows give repeated rows.
    """
    texts = with_fingerprint(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "fingerprint")
    found = with_next(texts, {"next_text": "text", "next_fingerprint": "fingerprint"})
    size = F.char_length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), cut))
    found = found.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    mark = F.col("fingerprint")
    return with_fingerprint(found, "edited", "edited_fingerprint").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(mark, F.col("edited_fingerprint")).alias("near_edited"),
        F.coalesce(likeness(mark, F.col("next_fingerprint")), F.lit(0.0)).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprints of all documents, of their edited texts, and how alike they are."""
    return edit_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
