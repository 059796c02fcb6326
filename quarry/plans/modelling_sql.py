"""Plain SQL statements of the modelling jobs whose results follow from the
raw passengers table alone, for cross-checking with DuckDB."""

RULE_CONFUSION_MATRIX_SQL = """
SELECT a.actual, p.predicted,
       CAST((SELECT count(*) FROM passengers WHERE survived = a.actual
             AND CAST(sex = 'female' AS INTEGER) = p.predicted) AS BIGINT) AS n
FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
"""

SCORE_CLASSIFICATION_METRICS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE survived = 1 AND sex = 'female') AS tp,
         count(*) FILTER (WHERE survived = 0 AND sex = 'female') AS fp,
         count(*) FILTER (WHERE survived = 1 AND sex <> 'female') AS fn,
         count(*) FILTER (WHERE survived = 0 AND sex <> 'female') AS tn
  FROM passengers),
m AS (
  SELECT (tp + tn) / (tp + tn + fp + fn) AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM (SELECT CAST(tp AS DOUBLE) tp, CAST(fp AS DOUBLE) fp, CAST(fn AS DOUBLE) fn, CAST(tn AS DOUBLE) tn FROM c))
SELECT accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

SCORE_ROC_CURVE_SQL = """
WITH s AS (
  SELECT fare AS score, count(*) FILTER (WHERE survived = 1) AS pos, count(*) FILTER (WHERE survived <> 1) AS neg
  FROM passengers WHERE fare IS NOT NULL AND NOT isnan(fare) GROUP BY fare),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM s)
SELECT 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER), score,
       sum(neg) OVER (ORDER BY score DESC) / (SELECT n FROM t),
       sum(pos) OVER (ORDER BY score DESC) / (SELECT p FROM t)
FROM s
"""

SCORE_ROC_AUC_SQL = """
WITH s AS (
  SELECT fare AS score, count(*) FILTER (WHERE survived = 1) AS pos, count(*) FILTER (WHERE survived <> 1) AS neg
  FROM passengers WHERE fare IS NOT NULL AND NOT isnan(fare) GROUP BY fare),
c AS (SELECT score, pos, neg, sum(neg) OVER (ORDER BY score) - neg AS below FROM s)
SELECT sum(pos * below + 0.5 * pos * neg) / (sum(pos) * sum(neg)) AS auc,
       CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives
FROM c
"""

# Training counts follow from the split quotas: ceil(0.2 n) test rows shared
# by largest remainder, the larger class winning a tie.
CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT survived, count(*) AS n_c FROM passengers GROUP BY survived),
t AS (SELECT sum(n_c) AS n, CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS q FROM c),
f AS (SELECT survived, n_c, (q * n_c) // n AS base, (q * n_c) % n AS rem, q FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, n_c DESC, survived) AS k,
             q - sum(base) OVER () AS left_over FROM f),
quota AS (SELECT survived, n_c, base + CASE WHEN k <= left_over THEN 1 ELSE 0 END AS test_n FROM r),
train AS (SELECT survived, n_c - test_n AS n FROM quota)
SELECT survived, CAST(n AS BIGINT) AS n, (SELECT sum(n) FROM train) / (2.0 * n) AS weight FROM train
"""
