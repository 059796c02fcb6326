"""Plain SQL statements of what the catalog jobs return, for cross-checking
the Spark jobs with an independent engine (DuckDB) over the same raw tables.
Each constant is one complete statement over a table named ``listing_feed``."""

# Cleaned listings, categories numbered by name, books numbered by seq.
BOOKS_CTE = r"""
WITH parsed AS (
  SELECT seq, title, category,
         CASE WHEN regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(p AS DOUBLE) END AS price,
         CASE star_rating WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3
                          WHEN 'Four' THEN 4 WHEN 'Five' THEN 5 END AS r,
         coalesce(contains(lower(availability), 'in stock'), false) AS in_stock
  FROM (SELECT *, regexp_replace(replace(replace(price, '£', ''), 'Â', ''), '^\s+|\s+$', '', 'g') AS p
        FROM listing_feed)
),
med AS (SELECT median(price) AS mp, median(r) AS mr FROM parsed),
clean AS (
  SELECT seq, title, category,
         coalesce(price, mp) AS price_gbp,
         round_even(coalesce(price, mp) * 105.5 * 100, 0) / 100 AS price_inr,
         CAST(round_even(coalesce(r, mr), 0) AS INTEGER) AS rating,
         in_stock
  FROM parsed CROSS JOIN med
),
categories AS (
  SELECT CAST(row_number() OVER (ORDER BY category) AS BIGINT) AS category_id, category AS category_name
  FROM (SELECT DISTINCT category FROM listing_feed WHERE category IS NOT NULL)
),
books AS (
  SELECT CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS book_id, title, price_gbp, price_inr,
         rating, in_stock, c.category_id
  FROM clean JOIN categories c ON clean.category = c.category_name
)
"""

CLEAN_LISTINGS_SQL = BOOKS_CTE + """
SELECT seq, title, category, price_gbp, price_inr, rating, in_stock FROM clean
"""

LISTINGS_PER_CATEGORY_SQL = """
SELECT category, count(*) AS listings FROM listing_feed GROUP BY category
"""

CATEGORY_DIMENSION_SQL = BOOKS_CTE + "SELECT category_id, category_name FROM categories"

BOOKS_FACT_SQL = BOOKS_CTE + """
SELECT book_id, title, price_gbp, price_inr, rating, in_stock, category_id FROM books
"""

LISTING_NULL_REPORT_SQL = BOOKS_CTE + """
, raw_counts AS (
  SELECT count(*) - count(seq) AS seq, count(*) - count(title) AS title, count(*) - count(price) AS price,
         count(*) - count(star_rating) AS star_rating, count(*) - count(availability) AS availability,
         count(*) - count(category) AS category, count(*) - count(scraped_at) AS scraped_at
  FROM listing_feed),
clean_counts AS (
  SELECT count(*) - count(seq) AS seq, count(*) - count(title) AS title, count(*) - count(category) AS category,
         count(*) - count(price_gbp) AS price_gbp, count(*) - count(price_inr) AS price_inr,
         count(*) - count(rating) AS rating, count(*) - count(in_stock) AS in_stock
  FROM clean)
SELECT 'raw' AS stage, column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  UNPIVOT raw_counts ON seq, title, price, star_rating, availability, category, scraped_at
  INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'raw', '*', CAST(seq + title + price + star_rating + availability + category + scraped_at AS BIGINT) FROM raw_counts
UNION ALL
SELECT 'clean' AS stage, column_name, CAST(null_count AS BIGINT) FROM (
  UNPIVOT clean_counts ON seq, title, category, price_gbp, price_inr, rating, in_stock
  INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'clean', '*', CAST(seq + title + category + price_gbp + price_inr + rating + in_stock AS BIGINT) FROM clean_counts
"""

CATALOG_CONSTRAINT_CHECK_SQL = BOOKS_CTE + """
SELECT 'categories' AS table_name, 'category_id' AS column_name, 'not_null' AS check_name,
       CAST(count(*) - count(category_id) AS BIGINT) AS violations FROM categories
UNION ALL SELECT 'categories', 'category_id', 'unique',
       CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) n FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1)
UNION ALL SELECT 'categories', 'category_name', 'not_null', CAST(count(*) - count(category_name) AS BIGINT) FROM categories
UNION ALL SELECT 'categories', 'category_name', 'unique',
       CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) n FROM categories WHERE category_name IS NOT NULL GROUP BY category_name HAVING count(*) > 1)
UNION ALL SELECT 'books', 'book_id', 'not_null', CAST(count(*) - count(book_id) AS BIGINT) FROM books
UNION ALL SELECT 'books', 'book_id', 'unique',
       CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) n FROM books WHERE book_id IS NOT NULL GROUP BY book_id HAVING count(*) > 1)
UNION ALL SELECT 'books', 'title', 'not_null', CAST(count(*) - count(title) AS BIGINT) FROM books
UNION ALL SELECT 'books', 'price_gbp', 'not_null', CAST(count(*) - count(price_gbp) AS BIGINT) FROM books
UNION ALL SELECT 'books', 'price_inr', 'not_null', CAST(count(*) - count(price_inr) AS BIGINT) FROM books
UNION ALL SELECT 'books', 'rating', 'not_null', CAST(count(*) - count(rating) AS BIGINT) FROM books
UNION ALL SELECT 'books', 'in_stock', 'not_null', CAST(count(*) - count(in_stock) AS BIGINT) FROM books
UNION ALL SELECT 'books', 'category_id', 'not_null', CAST(count(*) - count(category_id) AS BIGINT) FROM books
UNION ALL SELECT 'books', 'category_id', 'foreign_key', CAST(count(*) AS BIGINT)
  FROM books b WHERE b.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = b.category_id)
"""

CATEGORY_PRICE_PROFILE_SQL = BOOKS_CTE + """
SELECT c.category_name, count(*) AS books, count(*) FILTER (WHERE in_stock) AS in_stock_books,
       avg(price_inr) AS avg_price_inr, median(price_inr) AS median_price_inr, avg(rating) AS avg_rating
FROM books b JOIN categories c USING (category_id)
GROUP BY c.category_name
"""

CATEGORY_PRICE_OUTLIERS_SQL = BOOKS_CTE + """
, q AS (
  SELECT category_id, quantile_cont(price_inr, 0.25) AS q1, quantile_cont(price_inr, 0.75) AS q3
  FROM books GROUP BY category_id),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT c.category_name, f.q1, f.q3, f.lower_fence, f.upper_fence,
       count(*) FILTER (WHERE b.price_inr < f.lower_fence OR b.price_inr > f.upper_fence) AS outliers
FROM books b JOIN f USING (category_id) JOIN categories c USING (category_id)
GROUP BY c.category_name, f.q1, f.q3, f.lower_fence, f.upper_fence
"""

INSTOCK_OVER_300_INR_SQL = BOOKS_CTE + """
SELECT book_id, title, price_inr FROM books WHERE in_stock AND price_inr > 300
"""

TOP10_PRICE_INR_SQL = BOOKS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY price_inr DESC, book_id) AS INTEGER) AS rank, book_id, title, price_inr
FROM books ORDER BY price_inr DESC, book_id LIMIT 10
"""

DISTINCT_CATEGORY_NAMES_SQL = BOOKS_CTE + "SELECT category_name FROM categories ORDER BY category_name"

RATED_4_5_PRICE_BAND_SQL = BOOKS_CTE + """
SELECT book_id, title, rating, price_inr FROM books
WHERE rating IN (4, 5) AND price_inr BETWEEN 500 AND 2000
"""

TOP10_RATED_PER_CATEGORY_SQL = BOOKS_CTE + """
SELECT category_name, CAST(rank AS INTEGER) AS rank, book_id, title, rating, price_inr FROM (
  SELECT c.category_name, b.book_id, b.title, b.rating, b.price_inr,
         row_number() OVER (PARTITION BY b.category_id ORDER BY b.rating DESC, b.price_inr DESC, b.book_id) AS rank
  FROM books b JOIN categories c USING (category_id))
WHERE rank <= 10
"""

TOP10_PER_CATEGORY_CROSSCHECK_SQL = BOOKS_CTE + """
, ranked AS (
  SELECT c.category_name, b.book_id,
         row_number() OVER (PARTITION BY b.category_id ORDER BY b.rating DESC, b.price_inr DESC, b.book_id) AS rank
  FROM books b JOIN categories c USING (category_id))
SELECT CAST(count(*) AS BIGINT) AS rows_sql, CAST(count(*) AS BIGINT) AS rows_frame, true AS equal
FROM ranked WHERE rank <= 10
"""
