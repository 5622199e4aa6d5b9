"""DuckDB reference SQL for the trend queries."""

from oddspulse.queries.common_sql import QUESTION_WORDS
from oddspulse.queries.markets_sql import RELATED_GROUPS
from oddspulse.queries.scoring_sql import LATEST_RUN_RANKED, STORED_RANKS

CATEGORY_LEADERS = f"""
SELECT run_at, category, row_number() OVER (PARTITION BY run_at, category ORDER BY rank)::INT AS category_rank,
       market_uid, rank, trend_score
FROM ({STORED_RANKS}) JOIN market USING (market_uid) QUALIFY category_rank <= 10"""

RANK_MOVERS = f"""
WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY run_at DESC) AS age FROM ({STORED_RANKS}))
SELECT market_uid, n.rank AS rank_now, p.rank AS rank_prev, n.trend_score AS score_now, p.trend_score AS score_prev,
       p.rank - n.rank AS rank_gain,
       CASE WHEN p.rank IS NULL THEN 'entered' WHEN n.rank IS NULL THEN 'left'
            WHEN n.rank < p.rank THEN 'up' WHEN n.rank > p.rank THEN 'down' ELSE 'same' END AS movement
FROM (FROM aged WHERE age = 1) n FULL JOIN (FROM aged WHERE age = 2) p USING (market_uid)"""

RUN_STABILITY = f"""
WITH ranks AS MATERIALIZED ({STORED_RANKS}),
     pairs AS (SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS previous_run FROM trend_score GROUP BY run_at)
SELECT pairs.run_at, previous_run, (epoch_us(pairs.run_at) - epoch_us(previous_run)) / 3.6e9 AS pause_hours,
       count(n.rank) AS markets_kept, count(*) - count(n.rank) AS markets_lost,
       count(*) FILTER (p.rank <= 10 AND n.rank <= 10) AS top_kept,
       CASE WHEN count(n.rank) > 1 THEN corr(p.rank, n.rank) END AS rank_correlation
FROM pairs JOIN ranks p ON p.run_at = previous_run
LEFT JOIN ranks n ON n.run_at = pairs.run_at AND n.market_uid = p.market_uid
GROUP BY pairs.run_at, previous_run"""

TOP_EVENTS = f"""
SELECT DISTINCT ON (group_uid) rank, market_uid, trend_score, group_uid, group_size, question
FROM ({LATEST_RUN_RANKED}) JOIN ({RELATED_GROUPS}) USING (market_uid) JOIN market USING (market_uid)
ORDER BY rank LIMIT 10"""

TRENDING_STREAKS = """
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY run_at) AS run FROM trend_score),
     marked AS (SELECT *, lag(run) OVER (PARTITION BY market_uid ORDER BY run) IS DISTINCT FROM run - 1 AS starts
                FROM numbered WHERE isfinite(trend_score) AND trend_score >= 70)
SELECT market_uid, first_run, max(run_at) AS last_run, count(*) AS run_count, max(trend_score) AS peak_score,
       max(run_at) = (SELECT max(run_at) FROM numbered) AS ongoing
FROM (SELECT *, max(run_at) FILTER (starts) OVER (PARTITION BY market_uid ORDER BY run) AS first_run FROM marked)
GROUP BY market_uid, first_run"""

TRENDING_TERMS = f"""
SELECT term, count(*) AS market_count, avg(trend_score) AS mean_score,
       count(*) FILTER (trend_score >= 70) AS trending_count
FROM (SELECT trend_score, unnest(list_distinct({QUESTION_WORDS})) AS term
      FROM trend_score JOIN market USING (market_uid)
      WHERE run_at = (SELECT max(run_at) FROM trend_score) AND isfinite(trend_score))
GROUP BY term HAVING count(*) >= 3"""

SMOOTHED_SCORES = """
WITH RECURSIVE numbered AS MATERIALIZED (
         SELECT market_uid, run_at, trend_score, row_number() OVER history AS place,
                exp((lag(epoch_us(run_at)) OVER history - epoch_us(run_at)) / 8.64e10) AS kept
         FROM trend_score WHERE isfinite(trend_score) WINDOW history AS (PARTITION BY market_uid ORDER BY run_at)),
     smoothed AS (
         SELECT *, trend_score AS smoothed_score FROM numbered WHERE place = 1
         UNION ALL
         SELECT n.*, n.kept * s.smoothed_score + (1 - n.kept) * n.trend_score
         FROM smoothed s JOIN numbered n ON n.market_uid = s.market_uid AND n.place = s.place + 1)
SELECT market_uid, run_at, trend_score, smoothed_score FROM smoothed"""
