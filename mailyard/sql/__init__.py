"""Reference SQL (DuckDB dialect) stating what each query returns.

Each `<name>.sql` file is one query over views named after the stored tables
(mail_events, mail_event_lines, send_requests, desk_mail_events). Shared row sets are written once
as `_<name>.sql` fragments and placed in front of a query as WITH clauses by
`reference_sql`, in the order a query lists them in its first-line comment
`-- uses: a, b`. A fragment reads its input table through the placeholder
`{source}` (mail_events unless a use is written `name[table]`).
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def _fragment(use: str) -> str:
    name, _, source = use.partition("[")
    source = source.rstrip("]") or "mail_events"
    return f"{name} AS (\n{_read('_' + name).replace('{source}', source)}\n)"


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))


def reference_sql(name: str) -> str:
    """The full reference SQL of query `name`, with its shared row sets in front."""
    return compose(_read(name))


def compose(body: str) -> str:
    """Put the shared row sets named in the body's `-- uses:` line in front of it."""
    body = body.strip().rstrip(";")
    first = body.splitlines()[0] if body else ""
    uses = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    if not uses:
        return body
    ctes = ",\n".join(_fragment(u) for u in uses)
    rest = "\n".join(body.splitlines()[1:]).lstrip()
    if rest[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"
