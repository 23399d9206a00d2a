"""Mix data sources to target weights using fixed-size token blocks.

Each source's documents are concatenated in a seeded order, once per epoch, and split into blocks.
The mix has a number of block slots ("seats"), allocated to sources by Sainte-Laguë apportionment.
Seats are assigned to shards in quotient order, so every shard has an integer quota per source,
every prefix of the shards is itself correctly apportioned, and rounding errors do not accumulate.
A source fills its seats with full epochs first, then with a seeded sample of blocks from the next
epoch. Tokens are words delimited by ASCII whitespace.
"""

import math
import random
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.apportionment import capped_shares, sainte_lague
from cartlake.llm.runtime import Columns, with_arrow_columns, stage, unique_column_name
from cartlake.llm.words import TokenizedTexts
from cartlake.operators.rows import with_column_evaluated_once
from cartlake.sources.local_rows import create_local_df

_PLAN_SCHEMA = (
    "source string, source_size bigint, target double, quota bigint, seats_per_shard double, "
    "sure_blocks bigint, drawn_from bigint, stride bigint, phase bigint"
)


@dataclass(frozen=True)
class MixConfig:
    """Size, block and shard settings for a data mix.

    Attributes:
        scale: Size of the mix as a multiple of the total size of all weighted sources.
        max_epochs: Maximum number of times a token may be sampled. Any resulting shortfall in a
            source is redistributed to the others by weight.
        block_tokens: Tokens per block, unless ``tolerance`` requires fewer.
        tolerance: Maximum block size as a fraction of a source's target.
        shard_blocks: Blocks per shard, subject to quota rounding.
    """

    scale: float = 1.0
    max_epochs: int = 2
    block_tokens: int = 2048
    tolerance: float = 0.005
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the scale must not be negative, and all counts must be positive"
            )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Select the token ranges to sample from each row of ``docs`` (doc_id, text, source).

    Adds these columns, replacing any with the same name: ``size`` (the row's token count),
    ``source_size`` and ``target`` (its source's total and target token counts), ``taken`` (tokens
    sampled, including repeats) and ``pieces`` (the shard, per-source seat, start token and length
    of each sampled chunk).

    Null is a valid source. A source missing from ``weights`` has a null ``source_size`` and is not
    sampled. Null and empty texts have size 0, long texts span multiple blocks, and duplicate rows
    count separately. Quotient ties go to the source listed first in ``weights``. The result is
    deterministic for the same rows and seed. Collects one row per weighted source to the driver.
    """
    key_col, plan_col, start_col = (
        unique_column_name(docs, name) for name in ("own", "plan", "start")
    )
    # Compute running sums over buckets of about sqrt(row count) rows, never over a whole source.
    bucket_bits = max(1, docs.count().bit_length() // 2)
    row_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    bucket = F.struct(
        "source", F.shiftright(row_hash, 64 - bucket_bits).alias("number")
    )
    sized_df = with_arrow_columns(
        docs,
        lambda texts: {"size": TokenizedTexts(texts).counts},
        ["text"],
        "size bigint",
    )
    sized_df = sized_df.withColumn(
        key_col, F.struct(bucket.alias("bucket"), row_hash.alias("draw"))
    )

    buckets_df = stage(
        sized_df.groupBy(f"{key_col}.bucket").agg(F.sum("size").alias("size"))
    )
    names_df = F.broadcast(
        create_local_df(docs.sparkSession, zip(weights), "name string")
    )
    sources_df = buckets_df.groupBy("bucket.source").agg(F.sum("size"))
    sizes = dict(
        sources_df.join(
            names_df, F.col("source").eqNullSafe(F.col("name")), "semi"
        ).collect()
    )
    block_size, plans = _build_plan(
        {name: sizes.get(name, 0) for name in weights}, weights, config
    )

    plans = F.broadcast(create_local_df(docs.sparkSession, plans, _PLAN_SCHEMA))
    bucket_plans_df = (
        buckets_df.withColumn(
            "start", _preceding_size(["bucket.source"], ["bucket.number"])
        )
        .join(plans, F.col("bucket.source").eqNullSafe(F.col("source")), "left")
        .select(F.struct("*").alias(plan_col))
    )
    offset_in_bucket = _preceding_size(
        [f"{key_col}.bucket"], [f"{key_col}.draw", "doc_id", "size"]
    )
    sampled_tokens = F.aggregate(
        "pieces.length", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        sized_df.join(
            bucket_plans_df, F.col(key_col)["bucket"] == F.col(plan_col)["bucket"]
        )
        .withColumn(start_col, F.col(plan_col)["start"] + offset_in_bucket)
        .withColumn("source_size", F.col(plan_col)["source_size"])
        .withColumn("target", F.coalesce(F.col(plan_col)["target"], F.lit(0.0)))
        .withColumn(
            "pieces",
            _selected_chunks(
                F.col(start_col), F.col(plan_col), block_size, config.max_epochs
            ),
        )
        .withColumn("taken", sampled_tokens)
        .drop(key_col, plan_col, start_col)
    )


def extract_mixed_texts(mixed_df: DataFrame) -> DataFrame:
    """Return one row per sampled chunk, with its ``shard``, ``seat``, ``start`` and ``n_tokens``.

    ``text`` is replaced with the chunk's text. Rows with the same source and seat form one block.
    """

    def extract_chunks(texts: pa.Array, chunk_lists: pa.Array) -> Columns:
        tokenized = TokenizedTexts(texts)

        def with_text(
            row: int, shard: int, seat: int, start: int, length: int
        ) -> tuple:
            return (
                shard,
                seat,
                start,
                length,
                tokenized.excerpt(row, start, start + length),
            )

        indexed = enumerate(chunk_lists.to_pylist())
        return {
            "pieces": [
                [with_text(row, **chunk) for chunk in chunks] for row, chunks in indexed
            ]
        }

    numeric_cols = ("shard", "seat", "start", "n_tokens")
    fields = "".join(f"{name} bigint, " for name in numeric_cols)
    # Spark cannot run a Python UDF on an argument into which it has inlined nested lambdas.
    mixed_df = with_column_evaluated_once(mixed_df, "pieces", F.col("pieces"))
    return (
        with_arrow_columns(
            mixed_df,
            extract_chunks,
            ["text", "pieces"],
            f"pieces array<struct<{fields}text binary>>",
        )
        .withColumn("pieces", F.explode("pieces"))
        .withColumns({name: F.col("pieces")[name] for name in numeric_cols})
        .withColumn("text", F.col("pieces.text").cast("string"))
        .drop("pieces", "size", "source_size", "target", "taken")
    )


def _build_plan(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    config: MixConfig,
) -> tuple[int, list[tuple]]:
    """Return the block size in tokens and one ``_PLAN_SCHEMA`` row per source."""
    exact_weights = [Fraction(weight) for weight in weights.values()]
    if any(weight < 0 for weight in exact_weights):
        raise ValueError("weights must not be negative")
    capacities = [config.max_epochs * size for size in sizes.values()]
    targets = capped_shares(
        Fraction(config.scale) * sum(sizes.values()), exact_weights, capacities
    )
    is_capped = [target == capacity for target, capacity in zip(targets, capacities)]
    uncapped_targets = [t for t, capped in zip(targets, is_capped) if t and not capped]
    block_size = max(
        1,
        int(
            min(
                [config.block_tokens, *(config.tolerance * t for t in uncapped_targets)]
            )
        ),
    )

    max_blocks = [-(-capacity // block_size) for capacity in capacities]
    uncapped_weights = [
        Fraction(0) if capped else w for w, capped in zip(exact_weights, is_capped)
    ]
    allocated = sainte_lague(
        round(sum(uncapped_targets) / block_size), uncapped_weights, max_blocks
    )
    rows = []
    for i, (source, size) in enumerate(sizes.items()):
        quota = max_blocks[i] if is_capped[i] else allocated[i]
        seats_per_shard = float(config.shard_blocks * targets[i] / (sum(targets) or 1))
        selection = _select_blocks(
            size, quota, block_size, random.Random(f"{config.seed} {source!r}")
        )
        rows.append(
            (source, size, float(targets[i]), quota, seats_per_shard, *selection)
        )
    return block_size, rows


def _select_blocks(
    size: int, quota: int, block_size: int, rng: random.Random
) -> tuple[int, ...]:
    """Return the block sampling parameters for one source.

    These are the number of blocks guaranteed by full epochs, the number of candidate blocks in the
    next epoch, and the stride and phase that permute the candidates.
    """
    full_epochs = max(quota * block_size - 1, 0) // max(size, 1)
    guaranteed = full_epochs * size // block_size
    candidates = (full_epochs + 1) * size // block_size - guaranteed
    if quota <= guaranteed + 1:
        return quota, 1, 1, 0
    while (
        math.gcd(
            stride := rng.randint(1, min(candidates, 2**62 // candidates)), candidates
        )
        > 1
    ):
        pass
    return guaranteed, candidates, stride, rng.randrange(candidates)


def _preceding_size(partition_cols: list[str], order: list[str]) -> Column:
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _selected_chunks(
    offset: Column, plan: Column, block_size: int, max_epochs: int
) -> Column:
    """Return a document's chunks in selected blocks, given its token ``offset`` in its source."""

    def split_into_chunks(epoch: Column) -> Column:
        doc_start = offset + epoch * plan["source_size"]
        doc_end = doc_start + F.col("size")

        def build_chunk(block_index: Column) -> Column:
            candidate_index = block_index - plan["sure_blocks"]
            rank = (candidate_index * plan["stride"] + plan["phase"]) % plan[
                "drawn_from"
            ]
            seat = F.when(candidate_index < 0, block_index)
            seat = seat.when(
                candidate_index < plan["drawn_from"], plan["sure_blocks"] + rank
            )
            chunk_start = F.greatest(doc_start, block_index * block_size)
            return F.struct(
                F.floor((seat + 0.5) / plan["seats_per_shard"]).alias("shard"),
                seat.alias("seat"),
                (chunk_start - doc_start).alias("start"),
                (F.least(doc_end, (block_index + 1) * block_size) - chunk_start).alias(
                    "length"
                ),
            )

        first, last = (
            F.call_function("div", pos, F.lit(block_size))
            for pos in (doc_start, doc_end - 1)
        )
        return F.transform(F.sequence(first, last), build_chunk)

    chunks = F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), split_into_chunks)
    )
    selected = F.filter(chunks, lambda chunk: chunk["seat"] < plan["quota"])
    return F.when((F.col("size") > 0) & (plan["quota"] > 0), selected).otherwise(
        F.array()
    )
