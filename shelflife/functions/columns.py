"""Helpers for avoiding repeated evaluation of column expressions."""


def project_once(**columns: str) -> str:
    """Build a select expression that projects the named SQL expressions, evaluating each once per row.

    Predicate pushdown inlines projected expressions into the filter, which can repeat expensive parsing several
    times. Wrapping them in a generator prevents this, since Spark does not push the filter below it.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return f"inline(array(struct({fields})))"
