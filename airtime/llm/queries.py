"""Ready-to-run corpus queries. Each takes a session and a folder with the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm import quality, toxicity
from airtime.llm.collocations import mine_collocations, get_top_collocations
from airtime.llm.corpus import is_held_out, read_table
from airtime.llm.decontamination import flag_contaminated
from airtime.llm.minhash import MinHash
from airtime.llm.near_duplicates import find_near_duplicate_groups
from airtime.llm.packing import SequenceCapacity, split_into_pieces, pack_pieces
from airtime.llm.token_counts import count_tokens
from airtime.llm.token_store import write_token_store
from airtime.llm.tokenizing import tokenizer_path
from airtime.llm.url_filter import UrlRule, classify_urls
from airtime.scratch import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 0
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 2
SEQUENCE_CAPACITY = SequenceCapacity(tokens=2048)
COLLOCATIONS_PER_LANGUAGE = 2000

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Gambling, pharmacy and adult keywords. A page containing any of them is labelled as spam.
SPAM_WORDS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "pills",
    "viagra",
    "payday",
    "porn",
    "xxx",
)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and 80% similarity."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHash(words=4)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    docs = read_table(spark, folder, "documents")
    vocabulary_path = tokenizer_path(WORD_VOCABULARY)
    pieces_df = split_into_pieces(
        docs, vocabulary_path, WORD_END_ID, SEQUENCE_CAPACITY.longest_piece()
    )
    return pack_pieces(_replace_ids_with_checksum(pieces_df), SEQUENCE_CAPACITY)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, folder, "benchmark")).drop("text")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than a training sequence."""
    counts_df = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path(WORD_VOCABULARY)
    )
    return counts_df.withColumn(
        "over_limit", F.col("n_tokens") > SEQUENCE_CAPACITY.tokens
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its template's spam labels."""
    is_spam = F.lower("html").rlike(rf"(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])")
    return classify_urls(read_table(spark, folder, "pages"), is_spam, URL_RULES)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then read each by key and checksum its token ids."""
    docs = read_table(spark, folder, "documents")
    vocabulary_path = tokenizer_path(BYTE_VOCABULARY)
    store = write_token_store(
        docs, new_scratch_path(spark, "tokens"), vocabulary_path, BYTE_END_ID
    )
    return _replace_ids_with_checksum(store.read(docs))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with rules learned from the labels, and flag the held-out fold."""
    docs = read_table(spark, folder, "documents")
    rules = quality.fit_quality_rules(docs, read_table(spark, folder, "labels"))
    return _select_predictions(
        quality.score_quality(docs, rules), quality.MIN_QUALITY_SCORE
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document toxicity with a lexicon learned from the labels, and flag the held-out fold."""
    docs = read_table(spark, folder, "documents")
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, folder, "labels"))
    return _select_predictions(
        toxicity.score_toxicity(docs, lexicon), toxicity.MIN_TOXICITY_SCORE
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top collocations of two to five words with 100 or more occurrences."""
    scored_df = mine_collocations(read_table(spark, folder, "documents"))
    return get_top_collocations(scored_df, COLLOCATIONS_PER_LANGUAGE)


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _select_predictions(scored_df: DataFrame, min_score: float) -> DataFrame:
    return scored_df.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= min_score).cast("int").alias("predicted"),
    )
