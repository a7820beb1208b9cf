"""Reference SQL definitions of the jobs, in DuckDB's dialect.

The queries live in each package's ``sql`` folder and read the input tables by name. They favour
clarity over scalability, and the tests compare job output against them. A query declares its
dependencies on other definitions in a ``-- uses:`` directive.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_DIRECTIVE_PATTERN = re.compile(r"^ *-- uses: (.+)\n", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition with its dependencies inlined."""
    return prepend_definitions(_read_definition(name))


def prepend_definitions(statement: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for name in directive.split(", "):
                if name not in dependencies:
                    collect_dependencies(body := _read_definition(name))
                    dependencies[name] = body

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return _USES_DIRECTIVE_PATTERN.sub(
        "", f"WITH {ctes}\nSELECT * FROM (\n{statement})"
    )


def _read_definition(name: str) -> str:
    for path in _PACKAGE.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise LookupError(f"There is no SQL definition of {name}.")
