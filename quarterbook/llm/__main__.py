"""Run one corpus query: ``python -m quarterbook.llm language_id --data IN --output OUT``."""

from quarterbook.catalog import discover_queries
from quarterbook.llm import queries
from quarterbook.llm.cli import main

if __name__ == "__main__":
    main(discover_queries(queries))
