"""Synthetic labelled URLs, for users who have no training data of their own yet.

All URLs use reserved example domains.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    lit,
    lower,
    pmod,
    split,
    translate,
    when,
    xxhash64,
)

# Words from the names of gambling, adult, pharma spam, tracking, link-farm and piracy sites.
UNWANTED_WORDS = """casino poker bets betting slots jackpot roulette lotto adult porn xxx escort nude pills viagra
    steroids ads adserver track tracker popup clicks spam backlinks linkfarm warez keygen torrent payday replica"""

# Words from the names of benign sites.
ORDINARY_WORDS = """news daily journal review wiki docs library museum school university science research health garden
    recipes travel weather history music books sports city council forum studio software archive maps photo market
    family energy transport nature law finance design theatre radio clinic"""

# URL components shared by both classes.
FILLER_WORDS = "free best top my the online world hub zone club net pro plus 24 365 now"
SUBDOMAINS = "www. m. blog. en. shop. cdn."
DOMAINS = "example.com example.net example.org example test"
SECTIONS = "en de fr es p post page item category 2024"
URL_SUFFIXES = "/ .html .php /index.html"


def generate_training_urls(spark: SparkSession, num_rows: int = 3000) -> DataFrame:
    """Generate ``url`` and ``blocked`` rows. Every third is blocked for a keyword in its host or, less often, path."""
    is_blocked = col("id") % 3 == 0
    keyword_in_path = _random_flag("where", 5)
    site_name = when(
        is_blocked & ~keyword_in_path, _random_choice(UNWANTED_WORDS, "name")
    ).otherwise(_random_benign_word("name"))
    slug = when(
        is_blocked & keyword_in_path, _random_choice(UNWANTED_WORDS, "leaf")
    ).when(_random_flag("slug", 2), _random_benign_word("leaf"))
    separator = when(_random_flag("joint", 3), "").otherwise("-")
    url = concat_ws(
        "",
        lit("https://"),
        when(_random_flag("has subdomain", 2), _random_choice(SUBDOMAINS, "subdomain")),
        when(
            _random_flag("has prefix", 3),
            concat(_random_filler_word("prefix"), separator),
        ),
        site_name,
        when(
            _random_flag("has suffix", 3),
            concat(separator, _random_filler_word("suffix")),
        ),
        format_string(
            ".%s/%s/",
            _random_choice(DOMAINS, "domain"),
            _random_choice(SECTIONS, "section"),
        ),
        coalesce(slug, _random_index("number", 10_000).cast("string")),
        when(_random_flag("has ending", 2), _random_choice(URL_SUFFIXES, "ending")),
    )
    return spark.range(num_rows, numPartitions=1).select(
        url.alias("url"), is_blocked.alias("blocked")
    )


def _random_index(salt: str, num_choices: int) -> Column:
    return pmod(xxhash64("id", lit(salt)), lit(num_choices)).cast("int")


def _random_flag(salt: str, one_in: int) -> Column:
    return _random_index(salt, one_in) == 0


def _random_choice(words: str, salt: str) -> Column:
    return get(split(lit(words), r"\s+"), _random_index(salt, len(words.split())))


def _random_benign_word(salt: str) -> Column:
    """Return a benign word or random letters, so that the model learns to allow unseen names."""
    letters = translate(
        lower(conv(_random_index(salt, 26**6).cast("string"), 10, 26)),
        "0123456789",
        "qrstuvwxyz",
    )
    return when(_random_flag(f"random {salt}", 3), letters).otherwise(
        _random_choice(ORDINARY_WORDS, salt)
    )


def _random_filler_word(salt: str) -> Column:
    return when(
        _random_flag(f"plain {salt}", 2), _random_choice(FILLER_WORDS, salt)
    ).otherwise(_random_benign_word(salt))
