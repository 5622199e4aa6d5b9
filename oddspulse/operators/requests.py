"""Validate and answer a log of read requests in batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddspulse.functions.text import (
    character_ngrams,
    longest_literal,
    wildcard_to_regex,
    build_search_pattern,
)
from oddspulse.functions.time import utc_date
from oddspulse.operators.joins import lookup
from oddspulse.operators.ordered import as_of_join
from oddspulse.operators.ranking import with_rank
from oddspulse.operators.serving import (
    DEFAULT_DAYS,
    DEFAULT_TOP,
    MAX_DAYS,
    MAX_TOP,
    SEARCH_LIMIT,
)
from oddspulse.schemas import DELTAS
from oddspulse.session import task_count
from oddspulse.sources.scratch import materialize

ROUTES = ("top", "momentum", "timeline", "search", "health")
REQUESTS_PER_PART = 20
ANCHOR_LENGTH = 3
MAX_BROADCAST_BYTES = 16 << 20


def checked_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add `effective_limit` (with defaults applied) and the validation `verdict`."""
    route = F.col("route")
    limit = F.col("effective_limit")
    effective_limit = (
        F.when(route == "top", F.coalesce("top_n", F.lit(DEFAULT_TOP)))
        .when(route == "momentum", F.coalesce("day_count", F.lit(DEFAULT_DAYS)))
        .when(route == "search", SEARCH_LIMIT)
    )
    verdict = (
        F.when(~route.isin(*ROUTES), "unknown_route")
        .when((route == "top") & ~limit.between(1, MAX_TOP), "out_of_range")
        .when((route == "momentum") & ~limit.between(1, MAX_DAYS), "out_of_range")
        .when((route == "timeline") & F.col("market_uid").isNull(), "missing_parameter")
        .when((route == "search") & F.col("search_text").isNull(), "missing_parameter")
        .otherwise("ok")
    )
    return (
        requests.distinct()
        .withColumn("effective_limit", effective_limit)
        .withColumn("verdict", verdict)
    )


def answer_top(requests: DataFrame, scores: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the top markets for each valid top request, from the latest run as of the request time.

    Each requested run is ranked once and truncated to a top-N list per category and one overall. The limit
    is also applied within each task before the shuffle. Requests are then joined to the lists by position.
    """
    # The scope is a category, or null for the overall list. Wrapping it in an array makes the join null-safe.
    scope = F.array("category")
    overall_scope = F.array(F.lit(None).cast("string"))
    valid_requests = _filter_valid_requests(requests, "top").select(
        "request_id", "requested_at", "effective_limit", scope.alias("scope")
    )
    runs = materialize(scores.select("run_at").distinct())
    matched = as_of_join(
        valid_requests,
        runs,
        [],
        probe_time=F.col("requested_at"),
        fact_time="run_at",
        tiebreak=["request_id"],
    )
    requests_with_run = materialize(
        matched.select("request_id", "effective_limit", "scope", "match.run_at")
    )

    requested_runs = materialize(requests_with_run.select("run_at").distinct())
    run_scores = scores.select("run_at", "market_uid", "trend_score").join(
        requested_runs, "run_at"
    )
    top_lists = (
        with_rank(run_scores)
        .join(markets.select("market_uid", "category"), "market_uid")
        .withColumn("scope", F.explode(F.array_distinct(F.array(scope, overall_scope))))
        .withColumn(
            "pos",
            F.row_number().over(Window.partitionBy("run_at", "scope").orderBy("rank")),
        )
        .filter(F.col("pos") <= MAX_TOP)
    )
    requested_positions = requests_with_run.withColumn(
        "pos", F.explode(F.sequence(F.lit(1), "effective_limit"))
    )
    responses = requested_positions.join(top_lists, ["run_at", "scope", "pos"])
    return responses.select(
        "request_id", "pos", "run_at", "market_uid", "rank", "trend_score"
    )


def answer_momentum(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Return the index rows for each valid momentum request, up to and including the request date."""
    request_date = utc_date("requested_at")
    dates = F.transform(
        F.sequence(F.lit(0), "effective_limit"),
        lambda offset: F.date_sub(request_date, offset),
    )
    requested_dates = _filter_valid_requests(requests, "momentum").select(
        "request_id", F.explode(dates).alias("date")
    )
    return requested_dates.join(index, "date").select("request_id", *index.columns)


def answer_timeline(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the score history for each valid timeline request, as of the request time.

    The join is salted to handle skew: requests for a popular market are split into buckets, and its history,
    which is bounded by retention, is replicated to each bucket. Markets with few requests are not replicated.
    """
    valid_requests = materialize(
        _filter_valid_requests(requests, "timeline").select(
            "request_id", "market_uid", "requested_at"
        )
    )
    bucket_counts = materialize(
        valid_requests.groupBy("market_uid").agg(
            F.ceil(F.count("*") / REQUESTS_PER_PART).alias("parts")
        )
    )
    salted_requests = valid_requests.join(bucket_counts, "market_uid").withColumn(
        "part", F.pmod(F.xxhash64("request_id"), "parts")
    )
    replicated_scores = scores.join(bucket_counts, "market_uid").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return (
        salted_requests.repartition(
            task_count(requests.sparkSession), "market_uid", "part"
        )
        .join(replicated_scores.hint("merge"), ["market_uid", "part"])
        .filter(F.col("run_at") <= F.col("requested_at"))
        .select(
            "request_id",
            "market_uid",
            F.col("run_at").alias("timestamp"),
            "trend_score",
            *DELTAS
        )
    )


def answer_search(
    requests: DataFrame,
    markets: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the 50 newest matching markets for each valid search, evaluating each distinct pattern once."""
    valid_requests = _filter_valid_requests(requests, "search").select(
        "request_id", build_search_pattern(F.col("search_text")).alias("pattern")
    )
    newest_first = Window.partitionBy("pattern").orderBy(
        F.desc("created_at"), "market_uid"
    )
    results = (
        _match_patterns(
            valid_requests.select("pattern").distinct(), markets, max_broadcast_bytes
        )
        .withColumn("pos", F.row_number().over(newest_first))
        .filter(F.col("pos") <= SEARCH_LIMIT)
    )
    return lookup(valid_requests, results, "pattern").select(
        "request_id", "pos", "market_uid", "created_at"
    )


def _filter_valid_requests(requests: DataFrame, route: str) -> DataFrame:
    return checked_requests(requests.filter(F.col("route") == route)).filter(
        F.col("verdict") == "ok"
    )


def _match_patterns(
    patterns: DataFrame, markets: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return all matching (pattern, market) pairs without a cross join.

    Any match must contain the pattern's anchor, a prefix of its longest literal substring. Patterns are
    joined to the questions' character n-grams on that anchor, and only those candidates are tested.
    """
    searches = materialize(
        patterns.select(
            "pattern",
            wildcard_to_regex("pattern").alias("regex"),
            longest_literal("pattern").alias("literal"),
        )
        .withColumn("anchor", F.substring("literal", 1, ANCHOR_LENGTH))
        .withColumn("plain", F.col("pattern").rlike(r"\A%++[^%_\\]*+%*+\z"))
    )
    regex_bytes, anchor_lengths = searches.agg(
        F.sum(F.octet_length("regex")), F.collect_set(F.length("anchor"))
    ).first()

    texts = markets.select(
        "market_uid", "created_at", F.lower("question").alias("text")
    )
    ngrams = F.concat(
        *(character_ngrams("text", length) for length in anchor_lengths or [0])
    )
    market_ngrams = texts.withColumn("anchor", F.explode(ngrams))
    if (regex_bytes or 0) <= max_broadcast_bytes:
        candidates = market_ngrams.join(F.broadcast(searches), "anchor")
    else:
        # Join the text back afterwards to avoid shuffling it once per n-gram.
        candidates = (
            market_ngrams.select("anchor", "market_uid")
            .join(searches, "anchor")
            .join(texts, "market_uid")
        )
    is_match = F.contains("text", "literal") & (
        F.col("plain") | F.regexp_like("text", "regex")
    )
    return candidates.filter(is_match).select("pattern", "market_uid", "created_at")
