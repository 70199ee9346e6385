"""Entry point for ``python -m jobloom.llm``, which runs a single corpus job."""

from jobloom.catalog import discover_jobs
from jobloom.cli import main
from jobloom.llm import jobs

if __name__ == "__main__":
    main(catalog=discover_jobs([jobs]))
