"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, 2006) fitted on the whole corpus.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow it.
Every table adds one customer to a shared parent restaurant, whose base distribution is uniform over the known words
and one unknown word.

Inference uses blocked Gibbs sampling. Given the parent distribution and one auxiliary gamma variable per restaurant,
all dishes are independent, so a sweep resamples every table count in parallel and then resamples the parent. A bigram
that occurs once always has exactly one table, so the sweeps skip it.

Counts are stored in three DataFrames with one row of arrays per block: text chunks, bigram shards and word shards.
``exchange`` joins them. Only a few totals are collected to the driver. Words and bigrams are keyed by 63-bit hashes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from venuemill.llm.arrays import (
    flatten_lists,
    hash_integers,
    single_row_table,
    pack_indexes,
    segment_sums,
    run_start_mask,
    iter_single_rows,
    stable_argsort,
    unpack_indexes,
)
from venuemill.llm.exchange import (
    ROUTE_COLUMNS,
    ROUTES_SCHEMA,
    build_lookup_responses,
    build_requests,
    gather_requests,
    assign_shards,
    sum_by_slot,
)
from venuemill.llm.scratch import materialize
from venuemill.llm.seating import sample_tables
from venuemill.llm.texts import iter_block_slices, split_words, text_bytes
from venuemill.session import create_scratch_folder, scratch_scope

# Hash of the end-of-document token, which is also the context of a document's first token.
_END_TOKEN = 0
# Steps that shuffle per-token data run in this many parts to reduce peak disk usage.
_NUM_PARTS = 2
_REQUEST_KEY_SCHEMA = "owner bigint, asker bigint"
_RESPONSE_KEY_SCHEMA = "asker bigint, owner bigint"
_CHUNK_SCHEMA = """doc_ids array<bigint>, trains array<boolean>, bounds array<bigint>, vocabulary array<bigint>,
    tokens binary, n_tokens bigint, n_words bigint"""
_WORD_SHARD_SCHEMA = f"owner bigint, words array<bigint>, counts array<bigint>, n_tokens bigint, n_known bigint, {ROUTES_SCHEMA}"
_BIGRAM_SHARD_SCHEMA = f"""owner bigint, seen array<tinyint>, contexts array<bigint>, words array<bigint>, customers array<bigint>,
    n_once bigint, n_twice bigint, {ROUTES_SCHEMA}"""
_SEATING_SCHEMA = f"""owner bigint, tables array<bigint>, dishes array<float>, auxiliary array<float>, mass array<float>,
    parent_customers bigint, parent_tables bigint, total_mass double, {ROUTES_SCHEMA}"""
_SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


class PitmanYorConfig(NamedTuple):
    """Priors and sampler settings. If ``discount`` is None, it is estimated from the counts of counts."""

    discount: float | None = None
    strength: float = 10.0
    parent_discount: float = 0.6
    parent_strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def rng(self, *stream: int) -> np.random.Generator:
        """Return a generator seeded by step and shard, so that task retries are deterministic."""
        return np.random.default_rng([self.seed, *stream])


_CONTEXT_DRAWS, _PARENT_DRAWS, _SHARED_DRAWS = range(3)


class _SweepState(NamedTuple):
    """Sampler state after a sweep: word shards, parent totals and the sampling weights for the next sweep."""

    seating: DataFrame
    parent_customers: int
    parent_tables: int
    weights: DataFrame


def _materialize_in_parts(
    build_part: Callable[[int], DataFrame], folder: str
) -> DataFrame:
    return reduce(
        DataFrame.union,
        [
            materialize(build_part(part), f"{folder}/{part}")
            for part in range(_NUM_PARTS)
        ],
    )


def _group_part_by_key(df: DataFrame, key: str, part: int) -> GroupedData:
    return df.filter(pmod(xxhash64(key), lit(_NUM_PARTS)) == part).groupBy(key)


def _tokenize(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_block_slices(batch["text"], chunk_bytes):
            words = split_words(batch["text"][block].to_pylist())
            vocabulary, vocab_indexes = np.unique(
                np.append(words.hashes(), _END_TOKEN), return_inverse=True
            )
            tokens = np.insert(
                vocab_indexes.astype(np.int32)[words.ids],
                words.bounds[1:],
                vocab_indexes[-1],
            )
            yield from single_row_table(
                doc_ids=batch["doc_id"][block],
                trains=batch["trains"][block],
                bounds=words.bounds + np.arange(len(words.bounds)),
                vocabulary=vocabulary,
                tokens=pack_indexes(tokens),
                n_tokens=len(tokens),
                n_words=len(vocabulary),
            ).to_batches()


def _training_token_mask(chunk: pa.RecordBatch) -> np.ndarray:
    return flatten_lists(chunk["trains"]).repeat(
        np.diff(flatten_lists(chunk["bounds"]))
    )


def _bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return hash_integers(contexts + 1) ^ words


def _distinct_bigrams(
    chunk: pa.RecordBatch | pa.Table, shards: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct bigrams' shard ids, contexts and words, sorted by shard, and each token's index into them."""
    tokens = unpack_indexes(chunk["tokens"])
    vocabulary = flatten_lists(chunk["vocabulary"])
    codes = np.roll(tokens, 1).astype(np.int64) * len(vocabulary) + tokens
    order = stable_argsort(codes)
    is_run_start = run_start_mask(codes[order])
    contexts, words = (vocabulary[tokens[order[is_run_start] - lag]] for lag in (1, 0))
    shard_ids = assign_shards(_bigram_keys(contexts, words), shards)
    shard_order = stable_argsort(shard_ids)
    inverse_order = np.empty(len(shard_ids), np.int32)
    bigram_indexes = np.empty(len(tokens), np.int32)
    inverse_order[shard_order] = np.arange(len(shard_ids), dtype=np.int32)
    bigram_indexes[order] = inverse_order[np.cumsum(is_run_start, dtype=np.int32) - 1]
    return (
        shard_ids[shard_order],
        contexts[shard_order],
        words[shard_order],
        bigram_indexes,
    )


def _count_words(chunks: DataFrame, shards: int) -> DataFrame:
    """Aggregate word counts into shards. Words that occur only in held-out text have a count of 0."""

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_single_rows(batches):
            words = flatten_lists(chunk["vocabulary"])
            counts = np.bincount(
                unpack_indexes(chunk["tokens"])[_training_token_mask(chunk)],
                minlength=len(words),
            )
            yield build_requests(
                chunk["chunk"][0].as_py(),
                assign_shards(words, shards),
                words=words,
                counts=counts.astype(np.int32),
            )

    def merge_counts(requests: pa.Table) -> pa.Table:
        words = flatten_lists(requests["words"])
        distinct, slots, routes = gather_requests(requests, "words", words)
        counts = sum_by_slot(slots, flatten_lists(requests["counts"]), len(distinct))
        totals = {"n_tokens": counts.sum(), "n_known": np.count_nonzero(counts)}
        return single_row_table(
            owner=requests["owner"][0].as_py(),
            words=words[distinct],
            counts=counts,
            **totals,
            **routes,
        )

    requests = chunks.mapInArrow(
        count_per_chunk,
        f"{_REQUEST_KEY_SCHEMA}, words array<bigint>, counts array<int>",
    )
    return materialize(
        requests.groupBy("owner").applyInArrow(merge_counts, _WORD_SHARD_SCHEMA)
    )


def _count_bigrams(chunks: DataFrame, shards: int, part: int) -> DataFrame:
    """Aggregate bigram counts into shards. ``seen`` is the count capped at 2; repeated bigrams keep exact counts."""

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_single_rows(batches):
            shard_ids, contexts, words, bigram_indexes = _distinct_bigrams(
                chunk, shards
            )
            counts = np.bincount(
                bigram_indexes[_training_token_mask(chunk)], minlength=len(words)
            ).astype(np.int32)
            chunk_id = chunk["chunk"][0].as_py()
            in_part = shard_ids % _NUM_PARTS == part
            yield build_requests(
                chunk_id,
                shard_ids[in_part],
                contexts=contexts[in_part],
                words=words[in_part],
                counts=counts[in_part],
            )

    def merge_counts(requests: pa.Table) -> pa.Table:
        contexts = flatten_lists(requests["contexts"])
        words = flatten_lists(requests["words"])
        distinct, slots, routes = gather_requests(
            requests, "words", _bigram_keys(contexts, words)
        )
        counts = sum_by_slot(slots, flatten_lists(requests["counts"]), len(distinct))
        return single_row_table(
            owner=requests["owner"][0].as_py(),
            seen=np.minimum(counts, 2).astype(np.int8),
            contexts=contexts[distinct[counts > 1]],
            words=words[distinct[counts > 1]],
            customers=counts[counts > 1],
            n_once=np.count_nonzero(counts == 1),
            n_twice=np.count_nonzero(counts == 2),
            **routes,
        )

    requests = chunks.mapInArrow(
        count_per_chunk,
        f"{_REQUEST_KEY_SCHEMA}, contexts array<bigint>, words array<bigint>, counts array<int>",
    )
    return requests.groupBy("owner").applyInArrow(merge_counts, _BIGRAM_SHARD_SCHEMA)


def _index_bigram_words(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary of a shard's repeated bigrams, and each bigram's context and word indexes in it."""
    words, indexes = np.unique(
        np.append(flatten_lists(shard["contexts"]), flatten_lists(shard["words"])),
        return_inverse=True,
    )
    return words, *indexes.reshape(2, -1)


def _resample_table_counts(
    model: PitmanYorConfig,
    sweep: int,
    shard: pa.Table,
    context_indexes: np.ndarray,
    word_indexes: np.ndarray,
    weights: pa.Table,
) -> np.ndarray:
    """Sample the table counts of a shard's repeated bigrams. Sweep 0 returns the chain's initial state."""
    customers = flatten_lists(shard["customers"])
    if sweep == 0:
        return np.ceil(customers**model.discount).astype(np.int64)
    weights = weights.sort_by("owner")
    table_weights = (
        model.discount
        * flatten_lists(weights["auxiliary"])[context_indexes]
        * flatten_lists(weights["parent"])[word_indexes]
    )
    return sample_tables(
        customers,
        table_weights,
        model.discount,
        model.rng(_CONTEXT_DRAWS, sweep, shard["owner"][0].as_py()),
    )


def _run_gibbs_sweep(
    model: PitmanYorConfig,
    bigrams: DataFrame,
    words: DataFrame,
    vocab_size: int,
    chain: list[_SweepState],
) -> _SweepState:
    """Resample all context restaurants, then the parent, and draw the weights for the next sweep."""
    sweep = len(chain)
    rng = model.rng(_SHARED_DRAWS, len(chain))
    previous_tables = chain[-1].parent_tables if chain else vocab_size
    gamma_shape = model.parent_strength / model.parent_discount + previous_tables
    parent_weight = model.parent_discount * rng.gamma(gamma_shape) / (vocab_size + 1)

    def resample_contexts(shard: pa.Table, weights: pa.Table) -> pa.Table:
        shard_words, context_indexes, word_indexes = _index_bigram_words(shard)
        extra_customers = flatten_lists(shard["customers"]) - _resample_table_counts(
            model, sweep, shard, context_indexes, word_indexes, weights
        )
        requests = build_requests(
            shard["owner"][0].as_py(),
            assign_shards(shard_words, shard["word_shards"][0].as_py()),
            words=shard_words,
            by_restaurant=sum_by_slot(
                context_indexes, extra_customers, len(shard_words)
            ),
            by_dish=sum_by_slot(word_indexes, extra_customers, len(shard_words)),
        )
        return pa.table(requests)

    def resample_parent(shard: pa.Table, updates: pa.Table) -> pa.Table:
        shard_id = shard["owner"][0].as_py()
        counts = flatten_lists(shard["counts"])
        updated_words = flatten_lists(updates["words"])
        shard_rng = model.rng(_PARENT_DRAWS, sweep, shard_id)
        distinct, slots, routes = gather_requests(updates, "words", updated_words)
        word_indexes = np.searchsorted(
            flatten_lists(shard["words"]), updated_words[distinct]
        )
        # Each token is the context of exactly one other, so a word's count is also its restaurant's customer count.
        tables, customers = (
            counts
            - sum_by_slot(
                word_indexes[slots], flatten_lists(updates[column]), len(counts)
            )
            for column in ("by_restaurant", "by_dish")
        )
        parent_tables = sample_tables(
            customers,
            np.full(len(counts), parent_weight),
            model.parent_discount,
            shard_rng,
        )
        discounted_counts = customers - model.parent_discount * parent_tables
        mass = shard_rng.gamma(discounted_counts)
        return single_row_table(
            owner=shard_id,
            tables=tables,
            dishes=discounted_counts.astype(np.float32),
            auxiliary=shard_rng.gamma(
                model.strength / model.discount + tables[word_indexes]
            ).astype(np.float32),
            mass=mass[word_indexes].astype(np.float32),
            parent_customers=customers.sum(),
            parent_tables=parent_tables.sum(),
            total_mass=mass.sum(),
            **routes,
        )

    update_schema = f"{_REQUEST_KEY_SCHEMA}, words array<bigint>, by_restaurant array<bigint>, by_dish array<bigint>"
    shards = bigrams.select(
        "owner", "word_shards", "contexts", "words", "customers"
    ).groupBy("owner")
    if chain:
        updates = shards.cogroup(chain[-1].weights.groupBy("asker")).applyInArrow(
            resample_contexts, update_schema
        )
    else:
        updates = shards.applyInArrow(
            lambda shard: resample_contexts(shard, None), update_schema
        )
    cogrouped = (
        words.select("owner", "words", "counts")
        .groupBy("owner")
        .cogroup(updates.groupBy("owner"))
    )
    seating = materialize(cogrouped.applyInArrow(resample_parent, _SEATING_SCHEMA))

    totals = (
        seating.groupBy().sum("parent_customers", "parent_tables", "total_mass").first()
    )
    customers, tables, mass = (total or 0 for total in totals)
    base_mass = rng.gamma(model.parent_strength + model.parent_discount * tables)

    def distribute_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_single_rows(batches):
            parent_probs = (
                flatten_lists(shard["mass"]) + base_mass / (vocab_size + 1)
            ) / (mass + base_mass)
            yield from build_lookup_responses(
                shard, auxiliary=flatten_lists(shard["auxiliary"]), parent=parent_probs
            ).to_batches()

    gamma_samples = seating.select("owner", "auxiliary", "mass", *ROUTE_COLUMNS)
    weights = gamma_samples.mapInArrow(
        distribute_weights,
        f"{_RESPONSE_KEY_SCHEMA}, auxiliary array<float>, parent array<float>",
    )
    return _SweepState(seating, customers, tables, weights)


def _lookup_bigram_stats(
    model: PitmanYorConfig, bigrams: DataFrame, chain: list[_SweepState], part: int
) -> DataFrame:
    """Look up the discounted count of each bigram in each chunk, averaged over the samples.

    Table counts are recomputed from their seeds, which is cheaper than storing them.
    """
    sweeps = range(len(chain) - model.samples, len(chain))

    def average_discounted_counts(shard: pa.Table, weights: pa.Table) -> pa.Table:
        _, context_indexes, word_indexes = _index_bigram_words(shard)
        weights_by_sweep = [
            weights.filter(weights["sweep"].to_numpy() == sweep) for sweep in sweeps
        ]
        tables = [
            _resample_table_counts(
                model, sweep, shard, context_indexes, word_indexes, sweep_weights
            )
            for sweep, sweep_weights in zip(sweeps, weights_by_sweep)
        ]
        capped_counts = flatten_lists(shard["seen"])
        discounted_counts = capped_counts * np.float32(1 - model.discount)
        discounted_counts[capped_counts > 1] = flatten_lists(
            shard["customers"]
        ) - model.discount * np.mean(tables, axis=0)
        return build_lookup_responses(shard, seated=discounted_counts)

    weights = reduce(
        DataFrame.union,
        [chain[sweep - 1].weights.withColumn("sweep", lit(sweep)) for sweep in sweeps],
    )
    cogrouped = _group_part_by_key(bigrams, "owner", part).cogroup(
        _group_part_by_key(weights, "asker", part)
    )
    return cogrouped.applyInArrow(
        average_discounted_counts, f"{_RESPONSE_KEY_SCHEMA}, seated array<float>"
    )


def _lookup_word_stats(
    model: PitmanYorConfig,
    words: DataFrame,
    vocab_size: int,
    samples: list[_SweepState],
) -> DataFrame:
    """Look up the count of each word in each chunk, with its parent probability and new-table weight per sample."""
    totals = [(sample.parent_customers, sample.parent_tables) for sample in samples]

    def compute_word_stats(shard: pa.Table, seatings: pa.Table) -> pa.Table:
        stats = {"counts": flatten_lists(shard["counts"])}
        seatings = seatings.sort_by("sample")
        for i, (customers, tables) in enumerate(totals):
            seating = seatings.slice(i, 1)
            uniform_mass = (model.parent_strength + model.parent_discount * tables) / (
                vocab_size + 1
            )
            stats[f"parent_{i}"] = (flatten_lists(seating["dishes"]) + uniform_mass) / (
                model.parent_strength + customers
            )
            stats[f"opening_{i}"] = (
                model.strength + model.discount * flatten_lists(seating["tables"])
            ).astype(np.float32)
        return build_lookup_responses(shard, **stats)

    indexed_seatings = [
        sample.seating.withColumn("sample", lit(i)) for i, sample in enumerate(samples)
    ]
    seatings = reduce(DataFrame.union, indexed_seatings).select(
        "owner", "sample", "tables", "dishes"
    )
    sample_schema = ", ".join(
        f"parent_{i} array<float>, opening_{i} array<float>"
        for i in range(len(samples))
    )
    cogrouped = (
        words.select("owner", "counts", *ROUTE_COLUMNS)
        .groupBy("owner")
        .cogroup(seatings.groupBy("owner"))
    )
    return cogrouped.applyInArrow(
        compute_word_stats,
        f"{_RESPONSE_KEY_SCHEMA}, counts array<bigint>, {sample_schema}",
    )


def _score_chunks(
    model: PitmanYorConfig,
    chunks: DataFrame,
    answers: DataFrame,
    bigram_shards: int,
    base_total: int,
    part: int,
) -> DataFrame:
    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        shard_order = np.argsort(responses["owner"].to_numpy())

        def get_values(column: str) -> np.ndarray:
            return flatten_lists(responses[column].take(shard_order))

        tokens = unpack_indexes(chunk["tokens"])
        bounds = flatten_lists(chunk["bounds"])
        token_weights = get_values("seated")[
            _distinct_bigrams(chunk, bigram_shards)[-1]
        ].astype(np.float64)
        contexts = np.roll(tokens, 1)
        counts = get_values("counts")
        for sample in range(model.samples):
            token_weights += (
                get_values(f"opening_{sample}")[contexts]
                * get_values(f"parent_{sample}")[tokens]
                / model.samples
            )
        return pa.table(
            {
                "doc_id": chunk["doc_ids"][0].values,
                "held_out": ~flatten_lists(chunk["trains"]),
                "n_tokens": np.diff(bounds),
                "n_known": segment_sums((counts > 0)[tokens], bounds),
                "base_score": np.add.reduceat(
                    np.log10((counts + 1) / base_total)[tokens], bounds[:-1]
                ),
                "score": np.add.reduceat(
                    np.log10(token_weights / (model.strength + counts)[contexts]),
                    bounds[:-1],
                ),
            }
        )

    return (
        _group_part_by_key(chunks, "chunk", part)
        .cogroup(_group_part_by_key(answers, "asker", part))
        .applyInArrow(score_chunk, _SCORE_SCHEMA)
    )


def score_documents(
    documents: DataFrame,
    is_training: Column,
    model: PitmanYorConfig = PitmanYorConfig(),
    *,
    chunk_bytes: int = 2**23,
    shard_entries: int = 2**20,
) -> DataFrame:
    """Fit the model on the documents where ``is_training`` is true, and score every document.

    Text is split on ASCII whitespace, with A to Z lowercased and one end token appended. Returns one row per input
    row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one unigram model), ``score`` (log10 probability under the fitted
    model, with each token's probability averaged over the samples) and ``perplexity``. ``chunk_bytes`` and
    ``shard_entries`` limit per-task memory usage.

    Null or empty text yields only the end token. Duplicate rows are counted and scored separately, null ids stay null,
    and a null ``is_training`` means held out. With no training text, every token maps to the unknown word and scores
    0. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if model.samples < 1 or model.burn_in < 0:
        raise ValueError(
            "The chain needs at least one sample, and its burn-in cannot be negative."
        )
    texts = documents.select(
        col("doc_id").cast("bigint"),
        is_training.eqNullSafe(True).alias("trains"),
        text_bytes().alias("text"),
    )
    spark = documents.sparkSession
    result_folder = create_scratch_folder(spark)
    with scratch_scope():
        chunks = texts.mapInArrow(partial(_tokenize, chunk_bytes), _CHUNK_SCHEMA)
        chunks = materialize(chunks.withColumn("chunk", monotonically_increasing_id()))
        sizes = chunks.groupBy().sum("n_tokens", "n_words").first()
        bigram_shards, word_shards = (
            ceil((size or 1) / shard_entries) for size in sizes
        )
        words = _count_words(chunks, word_shards)
        train_tokens, vocab_size = (
            total or 0 for total in words.groupBy().sum("n_tokens", "n_known").first()
        )

        response_folder = create_scratch_folder(spark)
        with scratch_scope():
            bigrams = _materialize_in_parts(
                partial(_count_bigrams, chunks, bigram_shards),
                create_scratch_folder(spark),
            )
            bigrams = bigrams.withColumn("word_shards", lit(word_shards))
            if model.discount is None:
                n_once, n_twice = (
                    total or 0
                    for total in bigrams.groupBy().sum("n_once", "n_twice").first()
                )
                model = model._replace(
                    discount=(n_once + 1) / (n_once + 2 * n_twice + 2)
                )
            chain = []
            for _ in range(1 + model.burn_in + model.samples):
                chain.append(_run_gibbs_sweep(model, bigrams, words, vocab_size, chain))
            bigram_stats = _materialize_in_parts(
                partial(_lookup_bigram_stats, model, bigrams, chain), response_folder
            )
            word_stats = materialize(
                _lookup_word_stats(model, words, vocab_size, chain[-model.samples :]),
                f"{response_folder}/words",
            )

        responses = bigram_stats.unionByName(word_stats, allowMissingColumns=True)
        base_total = train_tokens + vocab_size + 1
        scores = _materialize_in_parts(
            partial(_score_chunks, model, chunks, responses, bigram_shards, base_total),
            result_folder,
        )
    perplexity = F.pow(10, -col("score") / col("n_tokens"))
    return scores.withColumns(
        {"train_tokens": lit(train_tokens).cast("bigint"), "perplexity": perplexity}
    )
