"""Allowing and blocking URLs by rules on hosts and paths, with built-in functions only.

A host is keyed with its labels reversed, ``www.example.org`` as ``org.example.www.``, so that a
domain is a prefix of all its subdomains. One range join finds the ruled domains of each URL, and
a second one the ruled paths under those. The rules are never broadcast, so they may be as many
as the URLs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    split,
    struct,
    substring_index,
    translate,
    try_element_at,
    try_url_decode,
    when,
)

from wattsite.errors import InvalidOptionsError
from wattsite.llm.prefix_join import prefix_join
from wattsite.operators.staging import stage

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``): ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case and any
    port left in. The path follows it up to ``?`` or ``#``. Both are empty for a null URL or one
    without ``://``. Repeated rows and rows without an id each get their own result. URLs of any
    length count whole, an empty table gives no rows, and other columns are ignored.

    A row of ``rules`` (``host``, ``path``, ``verdict``) fits its host and all subdomains if the
    URL's path starts with its own. The ``rule`` that wins is the longest, written as host and
    path; of equally long ones that with the longer host; and block wins over allow. A rule without
    a path fits every path. One without a host or a verdict is ignored, and a verdict other than
    allow or block raises.

    If no rule fits the URL as it is written, ``rule`` is null and the last column, ``canonical_rule``,
    decides. That is the rule for the URL without user, port, escapes and dot segments, so that no
    other spelling slips past a block. Failing that too, the verdict is ``default``, or block
    without a host.
    """
    rules = _validate_rules(rules, default)
    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    canonical = struct(
        _canonical_host(col("host")).alias("host"),
        _canonical_path(col("path")).alias("path"),
    )
    spellings = posexplode(
        array_distinct(array(struct("host", "path"), canonical))
    ).alias("spelling", "url")
    # Staging fixes the numbers, which tell repeated rows apart.
    numbered = parsed.withColumn("number", monotonically_increasing_id()).select(
        "number", "page_id", spellings
    )
    fits = _match_rules(
        stage(numbered.select("number", "page_id", "spelling", "url.*")), rules
    )

    def of_spelling(spelling: int, name: str) -> Column:
        return F.max(when(col("spelling") == spelling, col(name)))

    written = [of_spelling(0, name).alias(name) for name in ("host", "path", "fit")]
    judged = fits.groupBy("number", "page_id").agg(
        *written, of_spelling(1, "fit").alias("canonical")
    )
    verdict = coalesce(
        "fit.label",
        "canonical.label",
        when(col("host") == "", BLOCK).otherwise(default),
    )
    canonical_rule = when(isnull("fit"), col("canonical.rule")).alias("canonical_rule")
    return judged.select(
        "page_id", "host", "path", "fit.rule", verdict.alias("verdict"), canonical_rule
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each URL at least once, with the ``fit`` of the longest rule under each of its domains. The greatest fit wins."""
    under_domains = prefix_join(
        urls.select(_host_key(col("host")).alias("key"), struct("*").alias("row")),
        rules.select(col("domain").alias("prefix"), lit("").alias("label")),
    )
    domains = under_domains.select(
        "row.*", "key", explode_outer("stack.length").alias("domain_length")
    )
    key = _path_key(expr("left(key, coalesce(domain_length, 0))"), col("path"))
    under_paths = prefix_join(
        stage(
            domains.select(
                key.alias("key"), struct(*urls.columns, "domain_length").alias("row")
            )
        ),
        rules.select(
            _path_key(col("domain"), col("path")).alias("prefix"),
            col("verdict").alias("label"),
        ),
    )
    innermost = under_paths.select(
        "row.*", try_element_at("stack", lit(-1)).alias("top")
    )
    rule = expr(
        "concat(right(host, domain_length - 1), left(path, top.length - domain_length - 1))"
    ).alias("rule")
    fit = struct("top.length", "domain_length", "top.label", rule)
    return innermost.withColumn("fit", when(isnotnull("top"), fit))


def _validate_rules(rules: DataFrame, default: str) -> DataFrame:
    usable = rules.filter("host <> '' AND verdict IS NOT NULL")
    if (
        default not in (ALLOW, BLOCK)
        or not usable.filter(~col("verdict").isin(ALLOW, BLOCK)).isEmpty()
    ):
        raise InvalidOptionsError(f"A verdict on URLs must be {ALLOW} or {BLOCK}.")
    domain = _host_key(_ascii_lower(col("host")))
    return usable.select(
        domain.alias("domain"), coalesce("path", lit("")).alias("path"), "verdict"
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _canonical_host(host: Column) -> Column:
    return rtrim(
        regexp_replace(substring_index(host, "@", -1), r":[0-9]*+\z", ""), lit(".")
    )


def _canonical_path(path: Column) -> Column:
    def enter(parent: Column, segment: Column) -> Column:
        up = left(parent, length(parent) - length(substring_index(parent, "/", -1)) - 1)
        down = concat(parent, lit("/"), segment)
        return (
            when(segment.isin("", "."), parent)
            .when(segment == "..", up)
            .otherwise(down)
        )

    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    closing = when(decoded.rlike(r"(?:\A|/)\.{0,2}\z"), "/").otherwise("")
    resolved = concat(aggregate(split(decoded, "/"), lit(""), enter), closing)
    return when(path.rlike(r"\A\z|%|/[/.]"), resolved).otherwise(path)


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(domain: Column, path: Column) -> Column:
    """No host holds a question mark, so the paths under different domains cannot be confused."""
    return concat(domain, lit("?"), path)
