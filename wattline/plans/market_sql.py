"""Reference SQL (DuckDB dialect) for the market tables, used by the tests to
check the Spark plans. Tables are registered as views under their names."""

from __future__ import annotations


def latest_usable_sql(feeds: str, as_of: str | None = None) -> str:
    """Winning usable responses of the feeds in the SQL list ``feeds``."""
    cutoff = f" and fetched_at <= {as_of}" if as_of else ""
    return f"""(select * from (
  select *, row_number() over (partition by feed, zone, request_start
                               order by fetched_at desc, response_id desc) as rn
  from market_responses
  where feed in ({feeds}) and status = 200 and json_valid(body)
    and json_type(body, '$.items') = 'ARRAY'{cutoff}) where rn = 1)"""


def item_num(field: str) -> str:
    return f"try_cast(json_extract_string(i.value, '$.{field}') as double)"


ITEM_DATE = "try_cast(substr(json_extract_string(i.value, '$.date'), 1, 19) as timestamp)"


def feed_items_sql(feed: str, columns: dict[str, str]) -> str:
    cols = ", ".join(f"{item_num(src)} as {out}" for out, src in columns.items())
    return (f"select w.zone, {ITEM_DATE} as date, {cols} "
            f"from {latest_usable_sql(repr(feed))} w, json_each(w.body, '$.items') i")
