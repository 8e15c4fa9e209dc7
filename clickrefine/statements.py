"""Reference SQL for validating query results against a second engine (DuckDB).

Each package stores its statements in a `sql` directory, one file per result. A `${name}` placeholder expands to
the contents of `name.sql`, which lets statements share common table expressions.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str, *extra_roots: Path) -> str:
    """Load `name.sql` from the library or `extra_roots`, recursively expanding its placeholders."""
    files = [
        file
        for root in (_PACKAGE_DIR, *extra_roots)
        for file in root.glob(f"*/sql/{name}.sql")
    ]
    if len(files) != 1:
        raise LookupError(f"Expected one file named {name}.sql, found {len(files)}.")
    template = Template(files[0].read_text(encoding="utf-8").strip())
    return template.safe_substitute(
        {key: load_sql(key, *extra_roots) for key in template.get_identifiers()}
    )
