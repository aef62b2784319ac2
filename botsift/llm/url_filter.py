"""Allow or block pages by URL, using explicit rules first and then learned path templates.

The paths of each host form a tree, which is generalised top-down. Numbers and identifiers become
placeholders, groups of rare siblings become ``*``, and branches whose bad-page rates do not differ
significantly are merged along with their subtrees. A template is rejected if its smoothed bad-page
rate is high, so a few labelled pages determine the verdict for all pages with that template.
Everything runs in Spark SQL, on aggregated counts rather than individual pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from botsift.llm.frames import (
    lookup_join,
    or_empty,
    materialize_with_stats,
    unpack_row,
    pack_row,
)
from botsift.storage import materialize

ALLOW, BLOCK = "allow", "block"

# URL keywords that indicate gambling, pharma spam and link-farm sites.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "spam",
    "viagra",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = r"(?i)\b(?=[a-f]*+[0-9])[0-9a-f]{8}[0-9a-f-]*+\b"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/de/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for inferring and scoring path templates.

    A segment with fewer than ``min_pages`` pages is rare, and ``min_variants`` or more rare
    siblings become a wildcard. Branches with at least ``min_labels`` labelled pages are merged if
    their bad-page rates are within ``max_z`` standard errors. A template's rate is smoothed towards
    its host's, and the host's towards the corpus rate, with a pseudo-count of ``smoothing``. A
    template is rejected if its rate is at least ``max_purity`` and it has a page labelled bad.
    Segments from ``depth`` onwards are treated as a single segment.
    """

    min_pages: int = 3
    min_variants: int = 4
    min_labels: int = 5
    max_z: float = 1.96
    smoothing: float = 4.0
    max_purity: float = 0.6
    depth: int = 6


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and the path, query or fragment; lowercase A-Z."""
    host = regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def looks_like_spam(url: Column | str, html: Column | str) -> Column:
    """Return a weak label: the URL has a spam keyword, or the visible text is at least 25% symbols.

    The label is null for a page with no spam keyword in its URL and no text.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>"
    visible_text = regexp_replace(html, markup_pattern, "")
    symbol_ratio = try_divide(
        regexp_count(visible_text, lit(r"[^\p{L}\p{M}\s]")), length(visible_text)
    )
    return or_empty(url).rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b") | (
        symbol_ratio >= 0.25
    )


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        return when(is_match, array(lit(rule.name), lit(rule.verdict)))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    return coalesce(*map(match_rule, sorted_rules), lit(None).cast("array<string>"))


def _normalize_path(path: Column) -> Column:
    """Replace identifiers and numbers in a path with placeholders, and drop empty segments."""
    masked = regexp_replace(
        regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return btrim(regexp_replace(masked, "/+", "/"), lit("/"))


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _merge_branch_names(branches: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the new ``name`` of each branch that becomes a wildcard or merges with a sibling.

    Each branch is z-tested against the sibling with the most labels among those with the same
    majority class (bad or good).
    """
    bad, labelled = col("bad"), col("labelled")
    is_rare = col("pages") < config.min_pages
    has_enough_labels = labelled >= max(1, config.min_labels)
    is_mostly_bad = 2 * bad > labelled
    branch = struct("labelled", "bad", "segment")
    parents = branches.groupBy("host", "template").agg(
        (count_if(is_rare) >= config.min_variants).alias("varies"),
        F.max(when(has_enough_labels & is_mostly_bad, branch)).alias("bad_anchor"),
        F.max(when(has_enough_labels & ~is_mostly_bad, branch)).alias("good_anchor"),
    )
    anchor = when(is_mostly_bad, col("bad_anchor")).otherwise(col("good_anchor"))
    pooled_rate = (bad + anchor["bad"]) / (labelled + anchor["labelled"])
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), labelled) + 1 / anchor["labelled"])
    )
    rate_diff = try_divide(bad, labelled) - anchor["bad"] / anchor["labelled"]
    is_similar = has_enough_labels & (F.abs(rate_diff) <= config.max_z * sqrt(variance))

    joined = lookup_join(
        branches,
        materialize_with_stats(parents, "parents"),
        ["host", "template"],
        skewed=True,
    )
    is_wildcard = is_rare & ~has_enough_labels & col("varies")
    wildcards = joined.filter(is_wildcard).select(
        "host", "template", "segment", lit("*")
    )
    merged = joined.filter(is_similar & (col("segment") != anchor["segment"])).select(
        "host",
        "template",
        explode(array("segment", anchor["segment"])).alias("segment"),
        format_string("{like %s}", anchor["segment"]).alias("name"),
    )
    return merged.distinct().union(wildcards)


def _infer_templates(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Add a ``template`` to each normalised path (``shape``), building it one segment at a time."""
    segments = split("shape", "/", config.depth)
    keys = ["host", "template", "segment"]
    df = shapes.withColumn("template", lit(""))
    for level in range(shapes.agg(F.max(size(segments))).first()[0] or 0):
        df = df.withColumn("segment", get(segments, level))
        branches = materialize(
            _sum_counts(df.filter(col("segment") != ""), *keys), "branches"
        )
        branch_names = materialize_with_stats(
            _merge_branch_names(branches, config), "merged"
        )
        extended_template = concat_ws(
            "/", "template", coalesce("name", "segment")
        ).alias("template")
        df = lookup_join(df, branch_names, keys, "left", skewed=True).select(
            *shapes.columns, extended_template
        )
        df = materialize(df, "templates")
    return df


def _template_purities(
    shape_templates: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return ``host, template, purity, rejected`` for every template."""

    def smooth_rate(prior: Column | float) -> Column:
        smoothed_bad_count = col("bad") + config.smoothing * prior
        return try_divide(smoothed_bad_count, col("labelled") + config.smoothing)

    templates = materialize(
        _sum_counts(shape_templates, "host", "template"), "template-counts"
    )
    corpus_rate = (
        templates.agg(try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0.0
    )
    host_priors = _sum_counts(templates, "host").select(
        "host", smooth_rate(corpus_rate).alias("prior")
    )
    purity = smooth_rate(col("prior"))
    is_rejected = (col("bad") > 0) & (purity >= config.max_purity)
    with_priors = lookup_join(
        templates, materialize_with_stats(host_priors, "hosts"), ["host"], skewed=True
    )
    return with_priors.select(
        "host", "template", purity.alias("purity"), is_rejected.alias("rejected")
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Add ``host, path, rule, verdict, template, purity`` to every row, based on its ``url``.

    ``is_bad`` is the page label, and is null for unlabelled pages. The longest matching rule sets
    the verdict, with block rules taking precedence on ties. If no rule matches, ``rule`` is null
    and the verdict depends on the template's ``purity``, its smoothed bad-page rate.

    A null URL, or one without ``://``, has an empty host and path. An empty path does not match the
    prefix ``/``. Duplicate rows are each counted and classified. Without labels, only rules can
    block a page. Empty input gives empty output. Input columns named like the output columns are
    overwritten.
    """
    host, path = col("host"), col("path")
    parsed = pages.select(
        pack_row(),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    ).withColumn("shape", _normalize_path(path))
    count_exprs = count("*"), count("is_bad"), count_if("is_bad")
    shapes = (
        parsed.groupBy("host", "shape")
        .agg(*count_exprs)
        .toDF("host", "shape", *_COUNT_COLUMNS)
    )
    shape_templates = _infer_templates(materialize(shapes, "shapes"), config)

    purities = materialize_with_stats(
        _template_purities(shape_templates, config), "purities"
    )
    shape_verdicts = lookup_join(
        shape_templates.drop(*_COUNT_COLUMNS),
        purities,
        ["host", "template"],
        skewed=True,
    )
    shape_verdicts = materialize_with_stats(shape_verdicts, "verdicts")
    matched_rule = _longest_matching_rule(host, path, rules)
    return unpack_row(
        lookup_join(
            parsed.drop("is_bad"), shape_verdicts, ["host", "shape"], skewed=True
        ),
        host=host,
        path=path,
        rule=matched_rule[0],
        verdict=coalesce(
            matched_rule[1], when(col("rejected"), BLOCK).otherwise(ALLOW)
        ),
        template=col("template"),
        purity=col("purity"),
    )
