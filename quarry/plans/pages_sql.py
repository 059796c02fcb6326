"""Plain SQL statement of the fetch-status job, for cross-checking with
DuckDB over a table named ``shop_pages``."""

PAGE_FETCH_STATUS_SQL = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at,
       arg_max(http_status, (fetched_at, page_id)) AS http_status, count(*) AS fetches,
       arg_max(http_status, (fetched_at, page_id)) = 200 AS usable
FROM shop_pages GROUP BY url
"""
