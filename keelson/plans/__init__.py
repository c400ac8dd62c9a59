"""The jobs: vessel detail, manager summary, registry checks, pricing, sheets and lists."""
