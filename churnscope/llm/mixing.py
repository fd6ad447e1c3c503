"""Mixing sources to target weights by temperature.

A source's weight is its share of the tokens to the power of an exponent below
1, so large sources count for less and small ones for more. The exponent is
found by repeated section of [0, 1] until the mix has the wanted entropy or no
source is repeated more often than allowed.

The weights are realised as a sequence of blocks with the same token budget, in
each of which every source has its weight. A source is read in a permutation of
its documents; where its quota is larger than it is, the next permutation
follows. All steps are DataFrame expressions, and running totals are taken in
two levels, so a source that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.documents import read_documents
from churnscope.session import checkpoint_root

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1 << 20
#: Documents of one source whose running total is one window.
WINDOW_DOCUMENTS = 2000
_CUTS = 16
#: Thai to Burmese, Khmer, Japanese and Chinese characters.
_NO_BLANKS = (
    r"\u0E00-\u109F\u1780-\u17FF\u3040-\u312F\u31A0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF"
    r"\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
)


def token_count(text: str = "text") -> Column:
    """Estimated tokens: words of a text, each character of a script without
    blanks between words, and one for the end; 1 for a null or blank text."""
    pattern = rf"[{_NO_BLANKS}]|[^ \t-\r{_NO_BLANKS}]+"
    return (F.coalesce(F.regexp_count(F.col(text), F.lit(pattern)), F.lit(0)) + 1).cast("bigint")


def _section(measure, sources: DataFrame, target: float) -> float:
    """The exponent in [0, 1] at which ``measure``, which falls with the
    exponent, comes down to ``target``; 1 if it is above it everywhere. Each
    pass over the source table tries ``_CUTS`` exponents at once."""
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        tried = [low + (high - low) * i / _CUTS for i in range(_CUTS + 1)]
        values = sources.agg(*[measure(F.lit(x)).alias(f"v{i}") for i, x in enumerate(tried)]).first()
        met = next((i for i, v in enumerate(values) if v <= target + 1e-12), _CUTS)
        if met == 0:
            return low
        low, high = tried[met - 1], tried[met]
    return high


def _entropy(exponent: Column) -> Column:
    """Entropy in nats of the weights that the exponent gives."""
    power = F.pow("share", exponent)
    return F.log(F.sum(power)) - F.sum(power * exponent * F.log("share")) / F.sum(power)


def _repeats(exponent: Column) -> Column:
    """How often the most repeated source occurs when none is cut."""
    ratio = F.pow("share", exponent - 1)
    return F.max(ratio) / F.min(ratio)


def source_weights(tokens: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None) -> DataFrame:
    """(source, tokens, documents, weight, quota) from rows of source and
    n_tokens. ``quota`` is the tokens a source contributes: all of them for the
    source that is repeated least, more for the others.

    Give a target ``entropy`` (nats) or, with that left out, ``max_repeats``.
    """
    sources = tokens.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("documents")).checkpoint()
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    shares = sources.withColumn("share", F.col("tokens") / F.lit(total))
    if sources.isEmpty():
        exponent = 1.0
    elif entropy is not None:
        exponent = _section(_entropy, shares, entropy)
    else:
        exponent = _section(_repeats, shares, max_repeats or 1.0)
    power = shares.withColumn("power", F.pow("share", F.lit(exponent)))
    all_power, least = power.agg(F.sum("power"), F.min(F.col("power") / F.col("tokens"))).first()
    return power.select(
        "source",
        "tokens",
        "documents",
        (F.col("power") / F.lit(all_power or 1.0)).alias("weight"),
        F.greatest(F.round(F.col("power") / F.lit(least or 1.0)), F.col("tokens")).cast("bigint").alias("quota"),
    )


def mix_sequence(
    docs: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None, block_tokens: int = BLOCK_TOKENS, seed: int = 11
) -> DataFrame:
    """The mixed sequence: key, source, n_tokens, weight, epoch, block and
    position in the block, one row per occurrence of a document.

    ``key`` holds the doc_id and a hash of the text. Rows without a source make
    one source. A source's last permutation ends with the document that meets
    its quota, so each source is within one document of its weight.
    """
    checkpoint_root(docs.sparkSession)
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))
    tokens = docs.select(key.alias("key"), "source", token_count().alias("n_tokens")).checkpoint()
    weights = source_weights(tokens, max_repeats, entropy)
    same_source = tokens["source"].eqNullSafe(weights["source"])
    epochs = F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("tokens")).cast("int") - 1)
    draw = F.xxhash64(F.lit(seed), "epoch", "key")
    read = (
        tokens.join(weights, same_source)
        .select("key", tokens["source"], "n_tokens", "weight", "quota", "documents", F.explode(epochs).alias("epoch"))
        .withColumn("draw", draw)
        .withColumn("part", F.pmod("draw", F.ceil(F.col("documents") / WINDOW_DOCUMENTS)))
    )
    part = ["source", "epoch", "part"]
    upto = Window.partitionBy("source").orderBy("epoch", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = read.groupBy(*part).agg(F.sum("n_tokens").alias("n")).select(*part, F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("before_part"))
    in_part = Window.partitionBy(*part).orderBy("draw", "key").rowsBetween(Window.unboundedPreceding, -1)
    placed = read.withColumn("in_part", F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0))).alias("r").join(
        parts.alias("p"), F.expr("r.source <=> p.source and r.epoch = p.epoch and r.part = p.part")
    )
    begins = F.col("before_part") + F.col("in_part")
    in_block = Window.partitionBy("block").orderBy("draw", "key")
    return (
        placed.where(begins < F.col("quota"))
        .select("key", "r.source", "n_tokens", "weight", "r.epoch", "draw", F.floor(begins / (F.col("weight") * block_tokens)).alias("block"))
        .withColumn("position", F.row_number().over(in_block) - 1)
        .drop("draw")
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which a training run reads the documents, sources mixed by
    temperature with at most ``MAX_REPEATS`` readings of any document.

    Returns doc_id, source, n_tokens, weight (of the source), epoch (how often
    the document came before), block and position. No document is left out.
    """
    sequence = mix_sequence(read_documents(spark, folder))
    return sequence.select(F.col("key.id").alias("doc_id"), "source", "n_tokens", "weight", "epoch", "block", "position")


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix reads it, all columns kept.

    Rows are dealt to partitions at random and lie there in the order of the mix:
    each written file is a smaller run through all blocks, with the sources in their
    weights from its start to its end.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))
    read = mix_sequence(docs).select("key", "source", "block", "position")
    # Repeated rows share a key: the first stands for all their readings.
    nth = F.row_number().over(Window.partitionBy("key", "source").orderBy("key"))
    rows = docs.select(key.alias("key"), "source", F.struct(*columns).alias("row")).withColumn("nth", nth).where("nth = 1").alias("d")
    return (
        rows.join(read.alias("m"), F.expr("d.key = m.key and d.source <=> m.source"))
        .select("row", "block", "position")
        .sortWithinPartitions("block", "position")
        .select("row.*")
    )
