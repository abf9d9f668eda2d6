"""Full-table queries that run each operator with production settings, as ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. The queries return
reports of ids, decisions and checksums; the underlying operators also return texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from marketlake.llm import (
    embedding_dedup,
    line_dedup,
    mixing,
    packing,
    pii,
    sharding,
    simhash,
    token_counts,
    top_k,
    toxicity,
)
from marketlake.llm.batches import read_tokenizer
from marketlake.session import apply_defaults
from marketlake.sources.scratch import materialize

SHARDS = 24
# Weights are assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)
# Labels are binary. A flagged document with at least this many distinct abusive words counts as severe.
SEVERE_MIN_WORDS = 3
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_BUDGET = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
# Vectors whose id is a multiple of this are used as nearest-neighbour queries.
QUERY_STRIDE = 20
NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory."""
    return apply_defaults(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Fit the toxicity model on the labelled documents of a corpus."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_severity_model(
        docs, labels, "toxic", escalate_at=SEVERE_MIN_WORDS
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, returning each cleaned text and its removed line count."""
    cleaned = line_dedup.remove_cross_site_lines(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select("doc_id", "text", "n_removed_lines")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of nearly equal byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move every boundary.
    Null text is treated as empty, so its checksum is 0.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    )
    return sharding.shard_by_bytes(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized mix, capped at three epochs."""
    mix = mixing.mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, shards=SHARDS
    )
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.95, its connected component and its keep flag."""
    return embedding_dedup.embedding_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity from 0 (harmless) to 2 (severe) and flag those rejected as toxic."""
    scored = toxicity.with_severity(
        read_table(spark, data_dir, "documents"), severity_model(spark, data_dir)
    )
    return scored.select("doc_id", "severity", "p_toxic", "toxic")


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's byte and token counts, whether it exceeds 512 tokens, and how many characters fit."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "n_bytes", coalesce(octet_length("text"), lit(0)).cast("long")
    )
    counts = token_counts.count_tokens(
        docs, read_tokenizer(spark, COUNTING_TOKENIZER), TOKEN_BUDGET
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unobfuscated PII counts by type, a digest of those spans, and the full span list.

    ``spans`` also includes obfuscated identifiers, which are counted in ``n_disguised``.
    """

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("pii", lambda span: ~span["disguised"])
    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, pii.KINDS),
        sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(col("pii")).alias("spans"),
        (size("pii") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by quantized inner product for every twentieth vector."""
    vectors = materialize(top_k.quantize(read_table(spark, data_dir, "embeddings")))
    return top_k.top_k(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences, with a checksum of its token ids."""
    tokenizer = read_tokenizer(spark, PACKING_TOKENIZER)
    chunks = packing.tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), tokenizer
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and its connected component at Hamming distance <= 4."""
    components = simhash.simhash_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
