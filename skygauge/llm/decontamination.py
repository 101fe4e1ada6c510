"""Detects benchmark items in documents, even when their numbers, names or units were changed.

Texts are normalized to templates in which those tokens are typed placeholders. Template windows
are joined by hash, and a match counts only if the document fills the item's slots consistently.
Everything is built from DataFrame functions; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skygauge.llm.corpus import ROW_KEY, join_findings, keyed_texts
from skygauge.operators.joins import LookupTable
from skygauge.session import materialize

# A run of letters, a number with its separators, or a currency or percent sign.
TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[\p{Sc}%]"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of length, mass, volume, time, speed, temperature, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph degree degrees celsius fahrenheit kelvin
    $ € £ ¥ cent cents dollar dollars euro euros yen % percent
""".split()

# Words that are capitalised because they start a sentence, and so are not names.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    given he her his how if in is it its of on she so suppose that the their then there these they
    this to was we were what when where which while who why with you
""".split()


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` of the item's tokens
    or a ``min_coverage`` fraction of them. An item shorter than a window is treated as one window.
    Items shorter than ``min_item_tokens`` are too generic to identify and never match.

    Slots are consistent if equal item values map to equal document values, and different values
    to different ones. The score is the smaller of the two sides' distinct value counts divided by
    the number of distinct replacement pairs; it is 1 for a one-to-one mapping. Below
    ``min_consistency``, only verbatim windows count.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.85
    min_item_tokens: int = 4


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    ``coverage`` is the fraction of the item's tokens that matched, and ``reparameterised`` is true
    if some matched only with different slot values. Punctuation is ignored, and a copy may be in
    lower, upper or title case.
    """
    item_windows = materialize(_item_windows(benchmark, rule))
    widths = sorted(
        row.width for row in item_windows.select("width").distinct().collect()
    )
    doc_windows = _document_windows(keyed_texts(docs), widths or [rule.window])
    # A benchmark's hashes alone can still be broadcast when its full windows are too large.
    template_lookup = LookupTable(item_windows.select("key", "n_literal").distinct())
    hits = _with_literals_in_key(
        template_lookup.join(doc_windows, ["key"], spread_by="spread"), "values"
    )
    hits = LookupTable(_with_literals_in_key(item_windows, "item_values")).join(
        hits, ["key"], spread_by="spread"
    )

    match_keys = [*ROW_KEY, "item_id", "variant", "n_tokens"]
    by_position = _find_consistent_tokens(hits, match_keys, rule).groupBy(
        *match_keys, "position"
    )
    totals = by_position.agg(F.max("verbatim").alias("verbatim")).groupBy(match_keys)
    totals = totals.agg(
        F.count("*").alias("n_found"), F.min("verbatim").alias("verbatim")
    )
    leaks = totals.withColumn("coverage", F.col("n_found") / F.col("n_tokens")).filter(
        (F.col("n_found") >= rule.min_tokens) | (F.col("coverage") >= rule.min_coverage)
    )
    best_match = F.max(F.struct("coverage", "verbatim"))
    return leaks.groupBy(*ROW_KEY, "item_id").agg(
        best_match["coverage"].alias("coverage"),
        (~best_match["verbatim"]).alias("reparameterised"),
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Report each row's ``contaminated`` flag, ``n_items`` matched and highest-coverage item.

    Ties go to the lowest ``item_id``. Null or empty documents and items never match, and long
    texts are searched in full. Each row is evaluated on its own text, even when ids are null or
    duplicated. Duplicate items count once.
    """
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("order"), "item_id", "reparameterised")
    )
    summary = find_leaks(docs, benchmark, rule).groupBy(ROW_KEY)
    summary = summary.agg(
        F.count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        best_match.alias("best"),
    )
    joined, col_name = join_findings(docs.select("doc_id", "text"), summary)
    leak = F.col(col_name)
    return joined.select(
        "doc_id",
        leak.isNotNull().alias("contaminated"),
        F.coalesce(leak["n_items"], F.lit(0)).alias("n_items"),
        leak["best"]["item_id"].alias("item_id"),
        F.coalesce(leak["coverage"], F.lit(0.0)).alias("coverage"),
        F.coalesce(leak["best"]["reparameterised"], F.lit(False)).alias(
            "reparameterised"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows that :func:`contamination_report` would flag, preserving all columns."""
    contaminated_keys = find_leaks(docs, benchmark, rule).select(ROW_KEY).distinct()
    clean_docs, _ = join_findings(docs, contaminated_keys, "left_anti")
    return clean_docs


def _to_template_token(token: Column, value: Column) -> Column:
    is_name = (
        (token != value) & (token != F.upper(token)) & ~value.isin(SENTENCE_OPENERS)
    )
    return (
        F.when(((value < ":") & (value >= "0")) | value.isin(NUMBER_WORDS), "<number>")
        .when(value.isin(UNITS), "<unit>")
        .when(is_name, "<name>")
        .otherwise(value)
    )


def _is_placeholder(template_token: Column) -> Column:
    return template_token.startswith("<")


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercase tokens (``values``) and their ``template``."""
    return (
        df.withColumn("tokens", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0))
        .withColumn("values", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "values", _to_template_token))
        .drop("text", "tokens")
    )


def _window_starts(width: Column | int) -> Column:
    last_start = F.size("template") - width
    return F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))


def _item_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Generate the token windows of each item in its original, lower and title case.

    A window made entirely of slots would match any list of numbers or names, and in the generated
    title-case variant every word looks like a name. These windows must match verbatim, so all their
    values are literal. Otherwise one non-placeholder word lets a window match with different
    values, unless the item itself is in title case. Then the non-placeholder words, which are all
    sentence openers, must make up more than a quarter of the window.
    """
    case_variants = F.expr(
        "stack(3, text, false, lower(text), false, initcap(text), true)"
    )
    variants = benchmark.select(
        "item_id", case_variants.alias("text", "titled")
    ).distinct()
    variant_cols = {
        "variant": F.xxhash64("text"),
        "is_title": F.col("text") == F.initcap("text"),
    }
    items = (
        with_template(variants.withColumns(variant_cols))
        .withColumn("n_tokens", F.size("template"))
        .filter(F.col("n_tokens") >= rule.min_item_tokens)
        .withColumn("width", F.least("n_tokens", F.lit(rule.window)))
        .withColumn("item_start", _window_starts(F.col("width")))
    )
    template = F.slice("template", F.col("item_start") + 1, F.col("width"))
    n_fixed_tokens = F.col("width") - F.size(F.filter(template, _is_placeholder))
    is_generic_title = F.col("is_title") & (4 * n_fixed_tokens <= F.col("width"))
    requires_verbatim = F.col("titled") | (n_fixed_tokens == 0) | is_generic_title
    return items.select(
        *["item_id", "variant", "n_tokens", "width", "item_start"],
        F.xxhash64(template).alias("key"),
        F.when(requires_verbatim, F.col("width")).otherwise(0).alias("n_literal"),
        template.alias("item_template"),
        F.slice("values", F.col("item_start") + 1, F.col("width")).alias("item_values"),
    )


def _with_literals_in_key(windows: DataFrame, values_col: str) -> DataFrame:
    """Hash literal values into the join ``key`` so numeric tables only join to identical lists."""
    key = F.xxhash64("key", F.slice(values_col, 1, F.col("n_literal")))
    return windows.withColumn("key", key).drop("n_literal")


def _document_windows(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    tokens = [
        F.get("template", F.col("start") + offset) for offset in range(max(widths))
    ]
    keys = [F.xxhash64(*tokens[:width]) for width in widths]
    windows = with_template(texts).withColumn("start", _window_starts(min(widths)))
    return windows.select(
        *ROW_KEY,
        "start",
        (F.explode(F.array(keys)) if len(keys) > 1 else keys[0]).alias("key"),
        F.slice("values", F.col("start") + 1, max(widths)).alias("values"),
        F.xxhash64("doc_id", "start").alias("spread"),
    )


def _find_consistent_tokens(
    hits: DataFrame, match_keys: Sequence[str], rule: MatchRule
) -> DataFrame:
    """Return the ``position`` and ``verbatim`` flag of each item token in an accepted match.

    Windows with the same offset between item and document form one alignment and are checked for
    consistency together. An alignment has at most as many windows as the item has tokens.
    """

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    def count_distinct_values(side: int) -> Column:
        values = F.transform(
            "replacements", lambda pair: F.substring_index(pair, " ", side)
        )
        return F.size(F.array_distinct(values))

    is_verbatim = F.slice("values", 1, F.col("width")) == F.col("item_values")
    aligned_tokens = F.arrays_zip("item_template", "item_values", "values")
    slots = F.filter(
        aligned_tokens, lambda token: _is_placeholder(token["item_template"])
    )
    pairs = F.transform(
        slots, lambda slot: F.concat_ws(" ", slot["item_values"], slot["values"])
    )
    positions = F.sequence("item_start", F.col("item_start") + F.col("width") - 1)
    alignments = hits.groupBy(
        *match_keys, (F.col("start") - F.col("item_start")).alias("shift")
    ).agg(
        collect_union(pairs).alias("replacements"),
        collect_union(positions).alias("matched"),
        collect_union(F.when(is_verbatim, positions)).alias("copied"),
    )
    is_consistent = F.least(
        count_distinct_values(1), count_distinct_values(-1)
    ) >= rule.min_consistency * F.size("replacements")
    consistent_positions = F.when(is_consistent, F.col("matched"))
    accepted_positions = F.create_map(
        F.lit(True), "copied", F.lit(False), consistent_positions
    )
    by_match_type = alignments.select(
        *match_keys, F.explode(accepted_positions).alias("verbatim", "positions")
    )
    return by_match_type.select(
        *match_keys, "verbatim", F.explode("positions").alias("position")
    )
