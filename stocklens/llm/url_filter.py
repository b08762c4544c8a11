"""Filtering web pages by their addresses.

Rules for hosts and paths come first. For other addresses the names in them
decide. Host names often run words together, so each is split into its
likeliest words by unigram frequencies, which come from the addresses
themselves: a table of candidate words is joined with their counts, and each
name is then split by the Viterbi algorithm. Multinomial naive Bayes compares
how well the words fit blocked topics and ordinary addresses, by word rates
that are given: nothing in a table of addresses says which ones to block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.llm.corpus import ddl, stored

ALLOW, BLOCK = "allow", "block"
#: Words of adult content, gambling, drug sales and pirated software. One is enough to block an address.
TOPIC_WORDS = (
    "adult", "adserver", "bet", "bets", "betting", "bingo", "casino", "escort", "gambling", "jackpot", "keygen", "lottery", "nude", "payday", "pharmacy", "poker", "porn", "porno", "sex", "slots",
    "spam", "viagra", "warez", "xxx",
)
#: Words that are frequent there and in advertising, but not rare elsewhere. It takes two.
HINT_WORDS = (
    "ads", "advert", "bonus", "cam", "cams", "cash", "cheap", "click", "coupon", "crack", "dating", "deals", "free", "loan", "loans", "pills", "popup", "prize", "replica", "track", "tracker",
    "tracking", "win", "winner",
)
#: How many times as frequent as elsewhere a word is in addresses to be blocked. All other words are equally frequent in both.
WORD_RATES = {**dict.fromkeys(TOPIC_WORDS, 100.0), **dict.fromkeys(HINT_WORDS, 3.0)}
#: Words that names of any kind of site are made of, by which longer names are split too.
COMMON_WORDS = ("blog", "book", "city", "data", "docs", "forum", "help", "home", "info", "lab", "library", "mail", "media", "museum", "net", "news", "online", "school", "science", "shop", "store", "travel", "web", "wiki", "world")
#: Longest word that is looked for in a name.
LONGEST_WORD = 20
#: Share of addresses expected to be blocked.
BLOCKED_SHARE = 0.2


def address_parts(url: str) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a column of addresses. Both are
    empty for null and for what has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (a host and the start of a path) that fits
    ``host`` or a domain above it, and ``path``; null if none does."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        fits.append(F.when(F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def names_of(text: Column) -> Column:
    """The runs of letters in a text, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")


def best_split(name: str, scores: dict[tuple[int, int], float]) -> list[str]:
    """The likeliest way to cut ``name`` into words; ``scores`` has the log
    probability of each known word by its place. A letter outside known words
    costs so much that they are left in one piece with their neighbours."""
    unknown = -25.0
    best, start, lone = [0.0], [0], [False]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1] + unknown, end - 1, True)]
        options += [(best[i] + scores[i, end], i, False) for i in range(max(0, end - LONGEST_WORD), end) if (i, end) in scores]
        value, i, alone = max(options)
        best.append(value)
        start.append(i)
        lone.append(alone)
    cuts = [len(name)]
    end, open_ = len(name), False
    while end:
        if lone[end] and open_:
            cuts[-1] = start[end]
        else:
            cuts.append(start[end])
        end, open_ = start[end], lone[end]
    return [name[i:j] for i, j in zip(cuts[:0:-1], cuts[-2::-1], strict=True)]


SPANS = pa.schema([("key", pa.string()), ("start", pa.int32()), ("size", pa.int32()), ("word", pa.string()), ("whole", pa.bool_())])
#: Letters of a name from which words start that are handed over at once.
AT_ONCE = 5000


def possible_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every stretch of up to ``LONGEST_WORD`` letters of each name, and whether it is the whole of it."""
    for batch in batches:
        for name, key in zip(batch["name"].to_pylist(), batch["key"].to_pylist(), strict=True):
            for first in range(0, len(name), AT_ONCE):
                places = [(i, n) for i in range(first, min(first + AT_ONCE, len(name))) for n in range(1, min(LONGEST_WORD, len(name) - i) + 1)]
                starts, sizes = map(list, zip(*places, strict=True))
                words = [name[i : i + n] for i, n in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(([key] * len(words), starts, sizes, words, [n == len(name) for n in sizes]), SPANS.types, strict=True)], schema=SPANS
                )


def split_names(names: DataFrame, counts: DataFrame, total: float) -> DataFrame:
    """(key, words) for each of ``names``, by the word frequencies in ``counts``;
    ``key`` is the name's digest."""
    names = names.withColumn("key", F.md5("name"))
    inside = names.mapInArrow(possible_words, ddl(SPANS))
    # A name doesn't vouch for itself: as a whole it needs to be seen elsewhere too.
    known = inside.join(counts, "word").withColumn("n", F.col("n") - F.col("whole").cast("int")).where("n > 0")
    known = known.groupBy("key").agg(F.collect_list(F.struct("start", "size", F.col("n").cast("double").alias("n"))).alias("found"))
    found = names.join(known, "key", "left")

    def work(name: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for own, words in zip(name.to_pylist(), found.to_pylist(), strict=True):
            out.append(best_split(own, {(w["start"], w["start"] + w["size"]): log(w["n"] / total) for w in words or []}))
        return pa.array(out, pa.list_(pa.string()))

    return found.select("key", F.arrow_udf(work, "array<string>")("name", "found").alias("words"))


def judge_addresses(pages: DataFrame, rules: dict[str, str], word_rates: dict[str, float] = WORD_RATES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of each page.

    ``rules`` maps hosts with the start of a path, such as ``example.com/en/``,
    to ``allow`` or ``block``. A rule fits its host and all subdomains; the
    longest that fits wins. Where none does, ``rule`` is null and the words of
    host and path decide: ``score`` is the log odds of naive Bayes, and those
    over zero are blocked. ``word_rates`` says how many times as frequent a
    word is in addresses to be blocked. Other words fit both kinds alike and
    don't count, so neither the length of an address nor how common its words are
    changes the verdict. A null address, or one without ``://``, has an
    empty host and path and is allowed unless a rule says otherwise.
    """
    host, path = address_parts("url")
    parts = stored(pages.select("page_id", host.alias("host"), path.alias("path")), "addresses")
    verdicts = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    parts = parts.withColumn("rule", matching_rule(rules)).withColumn("given", verdicts)

    # What is written alike is judged once, however many pages there are: whole hosts, and paths without numbers.
    clean = F.array_join(names_of(F.col("path")), " ")
    texts = parts.select(F.explode(F.array(F.col("host"), clean)).alias("text")).distinct().select("text", names_of(F.col("text")).alias("names"))
    texts = stored(texts, "address-texts")
    each = texts.select(F.explode("names").alias("name"))
    lexicon = pages.sparkSession.createDataFrame([(w,) for w in {*word_rates, *COMMON_WORDS}], "name string")
    counts = stored(each.unionByName(lexicon).groupBy(F.col("name").alias("word")).agg(F.count("*").alias("n")), "address-words")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = stored(split_names(each.distinct(), counts, float(total)), "split-names")

    rates = pages.sparkSession.createDataFrame([(w, log(rate)) for w, rate in word_rates.items()], "word string, odds double")
    odds = words.select("key", F.explode("words").alias("word")).join(rates, "word").groupBy("key").agg(F.sum("odds").alias("odds"))
    keys = F.transform("names", F.md5).alias("keys")
    scored = texts.select("text", keys).select("text", F.explode("keys").alias("key")).join(odds, "key").groupBy("text").agg(F.sum("odds").alias("odds"))
    scored = stored(scored, "address-scores")

    of_host = scored.select(F.col("text").alias("host"), F.col("odds").alias("host_odds"))
    of_path = scored.select(F.col("text").alias("clean"), F.col("odds").alias("path_odds"))
    judged = parts.withColumn("clean", clean).join(of_host, "host", "left").join(of_path, "clean", "left")
    score = F.coalesce("host_odds", F.lit(0.0)) + F.coalesce("path_odds", F.lit(0.0)) + log(BLOCKED_SHARE / (1 - BLOCKED_SHARE))
    verdict = F.coalesce("given", F.when(score > 0, BLOCK).otherwise(ALLOW))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), score.alias("score"))
