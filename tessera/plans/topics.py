"""Topics from whole books: topic tokens, corpus term counts, the vocabulary,
per-book count vectors and a latent Dirichlet allocation fit.

The vocabulary is every term but the most frequent ones, numbered by falling
count; it stays a DataFrame throughout (count vectors and the topic terms are
joins against it), so it is never gathered on the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.duckdb_text import STOP_WORDS_LIST
from tessera.functions.text import topic_terms
from tessera.operators.relational import assign_ids, spread_rows
from tessera.session import ensure_checkpoint_dir, work_dir
from tessera.sources.files import read_documents
from tessera.sources.sinks import write_lines, write_table
from tessera.sources.tables import load_table

# A line of its own; only a line feed ends a line.
HEADING = r"(?md)^[ \t\x0B\f\r]*CHAPTER [0-9]+[ \t\x0B\f\r]*$"


def book_tokens(books: DataFrame, text: str = "text") -> DataFrame:
    """Topic tokens of every book, in text order."""
    return spread_rows(books).withColumn("tokens", topic_terms(text))


def term_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of each term over all books."""
    return (tokens.select(F.explode("tokens").alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("n")))


def vocabulary(counts: DataFrame, drop_top: int = 20) -> DataFrame:
    """Terms by falling count (ties by term), without the first ``drop_top``,
    numbered from 0: ``(term_id, term, n)``."""
    ranked = assign_ids(counts, [F.col("n").desc(), F.col("term").asc()], "pos")
    return (ranked.where(F.col("pos") >= drop_top)
            .select((F.col("pos") - drop_top).cast("int").alias("term_id"), "term", "n"))


def count_rows(tokens: DataFrame, vocab: DataFrame, doc: str = "book_id") -> DataFrame:
    """``(doc, term, n)`` for every vocabulary term occurring in a document."""
    return _numbered_counts(tokens, vocab, doc).drop("term_id")


def _numbered_counts(tokens: DataFrame, vocab: DataFrame, doc: str) -> DataFrame:
    """Terms are counted where their documents lie; only the counts meet the vocabulary."""
    counts = tokens.select(doc, F.explode("tokens").alias("term")).groupBy(doc, "term").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(vocab.select("term", "term_id"), "term").select(doc, "term", "n", "term_id")


@F.udf(VectorUDT())
def _sparse_vector(size, ids, values):
    pairs = sorted(zip(ids or [], values or []))
    return SparseVector(size, [i for i, _ in pairs], [float(v) for _, v in pairs])


def count_vectors(tokens: DataFrame, vocab: DataFrame, doc: str = "book_id") -> DataFrame:
    """One sparse count vector per document over the vocabulary; documents
    without vocabulary terms get an empty vector."""
    size = vocab.count()
    per_doc = _numbered_counts(tokens, vocab, doc).groupBy(doc).agg(F.collect_list("term_id").alias("ids"),
                                    F.collect_list("n").alias("counts"))
    return (tokens.select(doc).join(per_doc, doc, "left")
            .select(doc, _sparse_vector(F.lit(size), "ids", "counts").alias("features")))


def fit_topics(vectors: DataFrame, vocab: DataFrame, k: int = 5, max_iter: int = 10,
               terms_per_topic: int = 10, seed: int = 1, optimizer: str = "em") -> DataFrame:
    """Fit LDA on count vectors; the ``terms_per_topic`` heaviest terms of each topic
    as ``(topic, rank, term, weight)``."""
    ensure_checkpoint_dir(vectors.sparkSession)
    # The fit reads its input several times; keep the built vectors instead of
    # rebuilding them on every pass.
    kept = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    model = LDA(k=k, maxIter=max_iter, seed=seed, optimizer=optimizer,
                featuresCol="features").fit(kept)
    topics = model.describeTopics(terms_per_topic).persist(StorageLevel.MEMORY_AND_DISK)
    topics.count()
    kept.unpersist()
    return heaviest_terms(topics, vocab)


def heaviest_terms(topics: DataFrame, vocab: DataFrame) -> DataFrame:
    """A model's described topics as ``(topic, rank, term, weight)``."""
    exploded = topics.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"))
    return (exploded.join(vocab.select(F.col("term_id").alias("tid"), "term"),
                          F.col("tw.termIndices") == F.col("tid"))
            .select("topic", (F.col("pos") + 1).cast("int").alias("rank"), "term",
                    F.col("tw.termWeights").alias("weight")))


def chapters(books: DataFrame) -> DataFrame:
    """Books cut at their chapter headings: ``(book_id, chapter, text)``, numbered from 1.

    A heading is a line of ``CHAPTER`` and a number.  Text before the first one is left out; a
    book without headings is one chapter.
    """
    parts = F.split("text", HEADING, -1)
    sections = F.when(F.size(parts) > 1, F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1)))).otherwise(parts)
    return (spread_rows(books).select("book_id", F.posexplode(sections).alias("place", "text"))
            .select("book_id", (F.col("place") + 1).cast("int").alias("chapter"), "text"))


def mix_chapter_topics(books: DataFrame, out_dir: str, k: int = 5, max_iter: int = 10, seed: int = 1) -> DataFrame:
    """Fit ``k`` topics on the chapters of all books and give each chapter its mixture.

    Writes each topic's ten heaviest terms with weights to ``out_dir/report``.  In a chapter
    without vocabulary terms all topics are equally likely.
    """
    spark = books.sparkSession
    ensure_checkpoint_dir(spark)
    key = F.concat_ws("/", "book_id", "chapter").alias("chapter_key")
    tokens = spark.read.parquet(write_table(
        chapters(books).select("book_id", "chapter", key, topic_terms("text").alias("tokens")), f"{out_dir}/tokens"))
    vocab = spark.read.parquet(write_table(vocabulary(term_counts(tokens)), f"{out_dir}/vocabulary"))
    vectors = spark.read.parquet(write_table(count_vectors(tokens, vocab, "chapter_key"), f"{out_dir}/vectors"))
    mixture = F.array_repeat(F.lit(1.0 / k), k)
    if not vocab.isEmpty():
        model = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", subsamplingRate=1.0, featuresCol="features").fit(vectors)
        write_lines(topic_report_lines(heaviest_terms(model.describeTopics(10), vocab)), f"{out_dir}/report", order_cols=["topic", "rank"])
        vectors = model.transform(vectors)
        found = vector_to_array("topicDistribution")
        mixture = F.when(F.aggregate(found, F.lit(0.0), lambda total, x: total + x) > 0, found).otherwise(mixture)
    return (tokens.join(vectors.select("chapter_key", mixture.alias("topic_distribution")), "chapter_key")
            .select("book_id", "chapter", F.size("tokens").cast("bigint").alias("n_tokens"), "topic_distribution"))


def topic_report_lines(topics: DataFrame) -> DataFrame:
    """``TOPIC: n`` headers followed by ``term<TAB>weight`` lines."""
    heads = topics.select("topic").distinct().select(
        "topic", F.lit(0).alias("rank"), F.concat(F.lit("TOPIC: "), F.col("topic").cast("string")).alias("line"))
    body = topics.select("topic", "rank",
                         F.concat_ws("\t", "term", F.format_string("%.6f", "weight")).alias("line"))
    return heads.unionByName(body)


def discover_topics_job(spark: SparkSession, books_path: str, out_dir: str, k: int = 5,
                        max_iter: int = 10) -> DataFrame:
    """The whole topic job: one document per file under ``books_path``; fits ``k``
    topics and writes ``TOPIC:`` blocks of ``term<TAB>weight`` lines."""
    docs = read_documents(spark, books_path)
    tokens = spark.read.parquet(write_table(book_tokens(docs).select("doc_path", "tokens"),
                                            f"{out_dir}/tokens"))
    vocab = spark.read.parquet(write_table(vocabulary(term_counts(tokens)), f"{out_dir}/vocabulary"))
    vectors = count_vectors(tokens, vocab, "doc_path")
    topics = spark.read.parquet(write_table(fit_topics(vectors, vocab, k=k, max_iter=max_iter),
                                            f"{out_dir}/topics"))
    write_lines(topic_report_lines(topics), f"{out_dir}/report", order_cols=["topic", "rank"])
    return topics


# ---- queries over a folder of tables -------------------------------------------------

def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_tokens(load_table(spark, data_dir, "books")).select("book_id", "tokens")


def book_topic_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens(spark, data_dir)


def book_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_counts(_tokens(spark, data_dir))


def book_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary(term_counts(_tokens(spark, data_dir)))


def book_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = _tokens(spark, data_dir)
    return count_rows(tokens, vocabulary(term_counts(tokens)))


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five topics of ten terms over the stored books."""
    out = work_dir(spark, "discover_topics")
    tokens = spark.read.parquet(write_table(_tokens(spark, data_dir), f"{out}/tokens"))
    vocab = spark.read.parquet(write_table(vocabulary(term_counts(tokens)), f"{out}/vocabulary"))
    return fit_topics(count_vectors(tokens, vocab), vocab)


def chapter_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each chapter of each book draws on five topics."""
    return mix_chapter_topics(load_table(spark, data_dir, "books"), work_dir(spark, "chapter_topics"))


_TOKENS_SQL = """
toks AS (SELECT book_id, unnest(list_filter(string_split_regex(lower(text), '[ \\t\\n\\r\\f\\x0B]'),
           lambda t: length(t) > 3 AND regexp_full_match(t, '\\p{L}+') AND NOT list_contains(@STOP@, t))) AS term
         FROM books),
counts AS (SELECT term, count(*) AS n FROM toks GROUP BY term),
ranked AS (SELECT term, n, row_number() OVER (ORDER BY n DESC, term) - 1 AS pos FROM counts),
vocab AS (SELECT (pos - 20)::INTEGER AS term_id, term, n FROM ranked WHERE pos >= 20)
"""


def _with_stop_words(sql: str) -> str:
    return sql.replace("@STOP@", STOP_WORDS_LIST)


# Reference SQL: corpus-wide counts of topic terms.
BOOK_TERM_COUNTS_SQL = _with_stop_words("WITH " + _TOKENS_SQL + " SELECT term, n FROM counts")

# Reference SQL: the vocabulary without the 20 most frequent terms.
BOOK_VOCABULARY_SQL = _with_stop_words("WITH " + _TOKENS_SQL + " SELECT term_id, term, n FROM vocab")

# Reference SQL: counts of vocabulary terms per book.
BOOK_COUNT_VECTORS_SQL = _with_stop_words(
    "WITH " + _TOKENS_SQL + " SELECT book_id, toks.term, count(*) AS n FROM toks "
    "JOIN vocab ON toks.term = vocab.term GROUP BY book_id, toks.term")

# Reference SQL: topic tokens of every book in text order.
BOOK_TOPIC_TOKENS_SQL = _with_stop_words(
    "SELECT book_id, list_filter(string_split_regex(lower(text), '[ \\t\\n\\r\\f\\x0B]'), "
    "lambda t: length(t) > 3 AND regexp_full_match(t, '\\p{L}+') AND NOT list_contains(@STOP@, t)) AS tokens "
    "FROM books")
