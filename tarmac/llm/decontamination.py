"""Benchmark passages inside training documents, found with an inverted index.

The index is a table of postings: where each term stands in each document.  It
is written in one pass over the texts, and every search reads it instead of
them.  A search starts from the rarest terms of each benchmark window.  Their
postings are shifted by the term's offset in the window, so those that agree on
a start are a likely occurrence, and the postings of the other terms confirm it.
All of this is DataFrame work, and only postings of the terms that a search
starts from, or of documents with a likely occurrence, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.common import broadcast_if_small, cut_lineage, lower_ascii, read, set_aside
from tarmac.session import new_run_dir

# Letters and digits of ASCII, and everything beyond ASCII.
# Other characters are named one by one: Java looks those up in a table, but tries ranges in turn.
TERM = "[^" + "".join(rf"\x{c:02X}" for c in range(128) if not chr(c).isdigit() and not chr(c).islower()) + "]+"


def terms_of(text: Column) -> Column:
    """The lower-cased words of a text, in order; none for null."""
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(TERM), F.lit(0)),
                      F.array().cast("array<string>"))


def text_key() -> Column:
    """Names a text by its id and content, so repeated ids stay apart."""
    return F.xxhash64("doc_id", "text")


def term_number(term: Column) -> Column:
    """The 64-bit number that stands for a term in the index; null for null."""
    return F.when(term.isNotNull(), F.xxhash64(term))


def store_postings(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the index of ``docs`` to ``folder``, by default a new one in the shared
    folder, and return it: key (of the text), doc_id, term, at.

    A row without a term ends each document, so its ``at`` is the number of words.
    Null and empty texts have this row only; repeated rows are indexed again.
    """
    folder = folder or new_run_dir(docs.sparkSession, "postings")
    terms = F.array_append(terms_of(F.col("text")), F.lit(None).cast("string"))
    # The key is computed before the terms are dealt to rows, or every row would hash the text.
    (docs.select(text_key().alias("key"), "doc_id", terms.alias("terms"))
     .select("key", "doc_id", F.posexplode("terms").alias("at", "term"))
     .select("key", "doc_id", term_number(F.col("term")).alias("term"), "at").write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Distinct windows of ``length`` words (phrase) with the items they are in.
    A shorter item is one window; an item without words has none."""
    n = F.size("terms")
    starts = F.when(n >= length, F.sequence(F.lit(1), F.greatest(n - length + 1, F.lit(1)))) \
        .when(n > 0, F.array(F.lit(1)))
    return (benchmark.select("item_id", terms_of(F.col("text")).alias("terms"))
            .select("item_id", "terms", F.explode(starts).alias("start"))
            .select("item_id", F.slice("terms", F.col("start"), F.lit(length)).alias("phrase"))
            .groupBy("phrase").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))


def rarest_terms(postings: DataFrame, windows: DataFrame, n_terms: int) -> DataFrame:
    """The ``n_terms`` rarest terms of each window: window (its number), phrase,
    items, term, offset, rank.  A window with a term that no document has is left out."""
    terms = windows.select("phrase", "items", F.posexplode("phrase").alias("offset", "term")) \
        .withColumn("term", term_number(F.col("term")))
    counts = (postings.select("term").join(broadcast_if_small(terms.select("term").distinct()), "term")
              .groupBy("term").agg(F.count("*").alias("n")))
    by_rarity = Window.partitionBy("phrase").orderBy("n", "offset")
    return (terms.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
            .withColumn("rank", F.row_number().over(by_rarity))
            .withColumn("least", F.min("n").over(Window.partitionBy("phrase")))
            .filter((F.col("rank") <= n_terms) & (F.col("least") > 0))
            .select(F.xxhash64("phrase").alias("window"), "phrase", "items", "term", "offset", "rank"))


def near_matches(postings: DataFrame, benchmark: DataFrame, length: int = 10, n_terms: int = 3,
                 span: int = 20) -> DataFrame:
    """Proximity matches: documents that hold the rarest terms of a benchmark
    window within ``span`` words, in any order: key, doc_id, phrase, items, at
    (the first word of each ``span`` words that begin with one of the terms and
    hold them all).
    """
    wanted = cut_lineage(rarest_terms(postings, cut_lineage(benchmark_windows(benchmark, length)), n_terms))
    terms = F.bit_or(F.expr("shiftleft(1, rank)"))
    needed = wanted.groupBy("window", "phrase", "items").agg(terms.alias("needed"))
    # A term is in many windows.  Its postings are brought to their documents once, and only there dealt to the windows.
    places = (postings.join(broadcast_if_small(wanted.select("term").distinct()), "term", "left_semi")
              .select("key", "doc_id", "term", "at").repartition("key"))
    # Most documents lack a term of most windows; only the others' places are compared.
    holders = (places.join(broadcast_if_small(wanted.select("window", "term", "rank")), "term")
               .groupBy("key", "doc_id", "window")
               .agg(terms.alias("found"), F.collect_set(F.struct("at", "rank")).alias("places"))
               .join(broadcast_if_small(needed), "window").filter("found = needed"))
    ahead = Window.partitionBy("key", "doc_id", "window").orderBy("at").rangeBetween(0, span - 1)
    return (holders.select("key", "doc_id", "window", "phrase", "items", "needed", F.inline("places"))
            .withColumn("near", terms.over(ahead)).filter("near = needed")
            .select("key", "doc_id", "phrase", "items", "at").distinct())


def phrase_matches(postings: DataFrame, benchmark: DataFrame, length: int = 10, n_terms: int = 2) -> DataFrame:
    """Exact matches: each place where ``length`` benchmark words stand word for
    word: key, start, phrase, items.  An item of fewer words is matched whole.
    """
    wanted = cut_lineage(rarest_terms(postings, cut_lineage(benchmark_windows(benchmark, length)), n_terms))
    # Which of a window's terms agree on a start, as bits: repeated rows add nothing.
    terms = F.bit_or(F.expr("shiftleft(1, rank)"))
    needed = wanted.groupBy("window", "phrase", "items").agg(terms.alias("needed"))
    likely = cut_lineage(postings.join(broadcast_if_small(wanted.select("window", "term", "offset", "rank")), "term")
                         .withColumn("start", F.col("at") - F.col("offset")).filter("start >= 0")
                         .groupBy("key", "start", "window").agg(terms.alias("found"))
                         .join(broadcast_if_small(needed), "window").filter("found = needed")
                         .select("key", "start", "window", "phrase", "items"))
    expected = likely.select("key", "start", "window", F.posexplode("phrase").alias("offset", "term")).select(
        "key", "start", "window", (F.col("start") + F.col("offset")).alias("at"), term_number(F.col("term")).alias("term"))
    confirmed = (postings.select("key", "at", "term")
                 .join(broadcast_if_small(likely.select("key").distinct()), "key", "left_semi").distinct()
                 .join(expected, ["key", "at", "term"]).groupBy("key", "start", "window").agg(F.count("*").alias("n")))
    return (likely.join(confirmed, ["key", "start", "window"]).filter(F.col("n") == F.size("phrase"))
            .select("key", "start", "phrase", "items"))


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10,
                  n_terms: int = 2) -> DataFrame:
    """The rows of ``docs`` with two more columns: ``n_words``, and ``matches``,
    an array of (start, phrase, items): each place where ``length`` benchmark
    words stand word for word.

    Null and empty texts have no words and no matches; null ids and repeated
    rows are kept as they are; an empty benchmark gives no matches.
    """
    matches = (phrase_matches(store_postings(docs), benchmark, length, n_terms)
               .groupBy("key").agg(F.collect_list(F.struct("start", "phrase", "items")).alias("_matches")))
    hidden, own = set_aside(docs)
    found = docs.select(*hidden, text_key().alias("key")).join(cut_lineage(matches), "key", "left")
    return found.select(*[column for name, column in own.items() if name not in ("n_words", "matches")],
                        F.size(terms_of(own["text"])).cast("bigint").alias("n_words"),
                        F.coalesce("_matches", F.array()).alias("matches"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no ``length`` words of a benchmark item.

    Rows without a text or an id stay, and so do repeated rows; an empty
    benchmark removes nothing.
    """
    hit = cut_lineage(phrase_matches(store_postings(docs), benchmark, length).select("key").distinct())
    hidden, own = set_aside(docs)
    return (docs.select(*hidden, text_key().alias("key")).join(broadcast_if_small(hit), "key", "left_anti")
            .select(*own.values()))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words inside passages of ten benchmark words, and the
    items they come from; then the benchmark windows whose rarest terms stand
    close together in it, and the number of their items."""
    benchmark = read(spark, tables, "benchmark")
    postings = store_postings(read(spark, tables, "documents"))
    covered = F.flatten(F.collect_set(F.sequence(F.col("start"), F.col("start") + F.size("phrase") - 1)))
    exact = phrase_matches(postings, benchmark).groupBy("key").agg(
        F.size(F.array_distinct(covered)).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    near = near_matches(postings, benchmark).groupBy("key").agg(
        F.countDistinct("phrase").alias("n_near"),
        F.size(F.array_distinct(F.flatten(F.collect_set("items")))).alias("n_near_items"))
    number = lambda n: F.coalesce(n, F.lit(0)).cast("bigint").alias(n)
    return (postings.filter("term is null").select("key", "doc_id", F.col("at").cast("bigint").alias("n_words"))
            .join(cut_lineage(exact), "key", "left").join(cut_lineage(near), "key", "left")
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .select("doc_id", "n_words", number("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated"), number("n_near"), number("n_near_items")))
