"""Whole-genome regression: association testing of related samples without a kinship matrix.

The trait is predicted from array genotypes by stacked ridge regressions (Mbatchou et al. 2021), and
each site is tested against the leave-one-chromosome-out (LOCO) residuals. This adjusts for genetic
relatedness as a mixed model would, at a cost that is linear in the number of samples.

1. Each *block* of consecutive variants yields a few *predictors*, one per ridge penalty.
2. A second ridge regression combines them. Up to a few thousand predictors are repartitioned into
   *strips* (ranges of samples) and their weights solved for directly. Beyond that, they stay
   partitioned by block and the conjugate gradient method is used.

Samples are split into cross-validation *folds*, and both steps make out-of-fold predictions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from genoloom import storage
from genoloom.errors import InputError
from genoloom.functions.batches import (
    batch_udf,
    to_binary_array,
    binary_to_byte_matrix,
    ceil_div,
    binary_to_numeric_matrix,
    group_sorted_batches,
    slice_batches,
    spans,
    to_arrow,
    to_batch,
    to_table,
    vector,
)
from genoloom.functions.calls import (
    CALLS_PER_BYTE,
    to_call_matrix,
    packed_size,
    standardise_calls,
)
from genoloom.functions.genome import AUTOSOMES, IS_AUTOSOME
from genoloom.model import Imputed, Study
from genoloom.operators.association import TEST_SCHEMA, compute_site_tests
from genoloom.operators.keyed import group_round_robin
from genoloom.operators.matrix import sum_packed_by_key, matrix_sum, sum_partition_terms
from genoloom.operators.null_model import NullModel
from genoloom.operators.ordering import number_rows
from genoloom.operators.variant_stats import with_statistics
from genoloom.runtime import create_local_df, new_scratch_dir, task_count
from genoloom.settings import StackingConfig

# Must be a multiple of ``CALLS_PER_BYTE``.
SAMPLES_PER_STRIP = 4096

# Predictor limit for the direct solver, which solves each fold's normal equations in one task.
MAX_PREDICTORS = 5000

_TOLERANCE, _MAX_PASSES = 1e-10, 10_000
_ROWS_PER_BAND = 64
_PREDICTIONS_SCHEMA = "chr int, slot int, prediction double"

# The reduction in squared error per penalty, and a function from penalty index to LOCO predictions.
StackingResult = tuple[np.ndarray, Callable[[int], DataFrame]]


@dataclass(frozen=True, eq=False)
class WholeGenomeModel:
    """A fitted model of a trait's polygenic background.

    Attributes:
        errors: the out-of-fold squared error for each heritability, as a fraction of the trait
            variance. Heritability 0 predicts nothing, so its error is 1.
        predictions: for each autosome ``chr`` and analysed ``slot``, the ``prediction`` from all
            other autosomes. Empty if no heritability outperforms 0.
        folder: the directory of LOCO residuals per autosome, or None if there are no predictions.
    """

    fixed: NullModel
    errors: dict[float, float]
    predictions: DataFrame
    folder: str | None

    @property
    def heritability(self) -> float:
        """The heritability with the lowest error, which determines the stacking penalty."""
        return min(self.errors, key=self.errors.get)


@dataclass(frozen=True, eq=False)
class _Folds:
    """The analysis samples and their trait, assigned round-robin to cross-validation folds."""

    slots: np.ndarray
    trait: np.ndarray
    count: int
    side: int

    @property
    def strips(self) -> list[int]:
        return np.unique(self.slots // self.side).tolist()

    def members(self, strip: int, fold: int) -> np.ndarray:
        """Return the indices, within the analysis samples, of those in the given strip and fold."""
        indices = np.arange(
            *self.slots.searchsorted([strip * self.side, (strip + 1) * self.side])
        )
        return indices[indices % self.count == fold]

    @property
    def held_out(self) -> np.ndarray:
        """A boolean mask of the analysis samples in each fold, with one row per fold."""
        return np.arange(len(self.slots)) % self.count == np.arange(self.count)[:, None]

    def products(self, members: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the normal equations [XX' | Xy] for ``features`` with one column per member."""
        return np.column_stack([features @ features.T, features @ self.trait[members]])


def fit_whole_genome(
    study: Study, null_model: NullModel, stacking: StackingConfig = StackingConfig()
) -> WholeGenomeModel:
    """Predict the residuals of a quantitative trait from all polymorphic autosomal variants.

    Missing calls are imputed with the founder mean. The result has no predictions if there are no
    such variants or if ``null_model`` cannot be used for testing.
    """
    _validate_stacking(stacking)
    spark = study.samples.spark
    baseline = WholeGenomeModel(
        null_model, {0.0: 1.0}, create_local_df(spark, [], _PREDICTIONS_SCHEMA), None
    )
    if null_model.obstacle:
        return baseline
    blocks, chromosomes, n_variants = _assign_blocks(study, stacking.block_variants)
    origins = np.repeat(chromosomes, len(stacking.heritabilities))
    if not n_variants:
        return baseline

    folds = _Folds(
        null_model.slots, null_model.residuals, stacking.folds, SAMPLES_PER_STRIP
    )
    by_block = group_round_robin(
        blocks, "block", tasks=task_count(spark, len(chromosomes))
    )
    predict = _make_block_predictor(
        folds, study.width, _ridge_penalties(stacking, n_variants)
    )
    fit_stack = (
        _fit_stack_direct if len(origins) <= MAX_PREDICTORS else _fit_stack_iterative
    )
    gains, predict_loco = fit_stack(
        by_block, predict, folds, origins, _ridge_penalties(stacking, len(origins))
    )
    relative_errors = 1 - gains / (null_model.residuals @ null_model.residuals)
    errors = baseline.errors | dict(
        zip(stacking.heritabilities, relative_errors.tolist())
    )
    if relative_errors.min() >= 1:
        return replace(baseline, errors=errors)
    predictions = predict_loco(relative_errors.argmin()).checkpoint()
    return WholeGenomeModel(
        null_model, errors, predictions, _write_loco_residuals(predictions, null_model)
    )


def _validate_stacking(stacking: StackingConfig) -> None:
    if stacking.folds < 2 or stacking.block_variants < 1:
        raise InputError(
            "stacking needs two folds and one variant in a block, at least"
        )
    if not stacking.heritabilities or not all(
        0 < h < 1 for h in stacking.heritabilities
    ):
        raise InputError("stacking needs heritabilities that lie between 0 and 1")


def _ridge_penalties(stacking: StackingConfig, n_features: int) -> np.ndarray:
    """Return the ridge penalty for each heritability, given ``n_features`` standardised inputs."""
    heritabilities = np.array(stacking.heritabilities)
    return n_features * (1 - heritabilities) / heritabilities


def _solve_ridge(normal_equations: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return one row of ridge coefficients per penalty."""
    gram = normal_equations[:, :-1]
    rhs = normal_equations[:, -1]
    identity = np.eye(len(normal_equations))
    return np.array(
        [np.linalg.solve(gram + penalty * identity, rhs) for penalty in penalties]
    )


def _assign_blocks(study: Study, block_size: int) -> tuple[DataFrame, np.ndarray, int]:
    """Return usable variants with their ``block``, each block's chromosome and the variant count."""
    polymorphic = with_statistics(study.where(IS_AUTOSOME), equilibrium=False).where(
        "maf > 0"
    )
    variants = polymorphic.select(
        "chr", "pos", "variant_key", "a1_freq", "calls"
    ).checkpoint()
    ranked = number_rows(variants, ["pos", "variant_key"], "place", within="chr")
    block_counts = [
        ceil_div(ranked.sizes[chromosome], block_size) for chromosome in AUTOSOMES
    ]
    block_offset = F.element_at(
        F.lit(np.cumsum([0, *block_counts]).tolist()), F.col("chr")
    )
    block = (
        (block_offset + F.expr(f"(place - 1) div {block_size}"))
        .cast("int")
        .alias("block")
    )
    return (
        ranked.rows.select(block, "a1_freq", "calls"),
        np.repeat(AUTOSOMES, block_counts),
        ranked.total,
    )


def _make_block_predictor(
    folds: _Folds, width: int, penalties: np.ndarray
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that computes a block's standardised predictors, split by fold and strip.

    The block stays packed, and is unpacked one strip at a time: once to fit and once to predict.
    """
    strip_bytes = folds.side // CALLS_PER_BYTE

    def iter_tiles(
        block: pa.Table,
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        packed = binary_to_byte_matrix(block["calls"], packed_size(width))
        frequency = block["a1_freq"]
        for strip in folds.strips:
            packed_strip = packed[:, strip * strip_bytes : (strip + 1) * strip_bytes]
            calls = to_call_matrix(
                to_binary_array(packed_strip), packed_strip.shape[1] * CALLS_PER_BYTE
            )
            for fold in range(folds.count):
                if len(members := folds.members(strip, fold)):
                    fold_calls = calls.take(folds.slots[members] % folds.side, axis=1)
                    yield fold, strip, members, standardise_calls(
                        fold_calls, vector(frequency)[:, None]
                    )

    def fit_primal(block: pa.Table) -> list[np.ndarray]:
        sums = np.zeros((folds.count, len(block), len(block) + 1))
        for fold, _, members, z in iter_tiles(block):
            sums[fold] += folds.products(members, z)
        return [
            _solve_ridge(train_sums, penalties)
            for train_sums in sums.sum(axis=0) - sums
        ]

    def fit_dual(block: pa.Table) -> list[np.ndarray]:
        """Solve the equivalent dual system, which is smaller with fewer samples than variants."""
        z = np.empty((len(block), len(folds.slots)))
        for _, _, members, tile in iter_tiles(block):
            z[:, members] = tile
        dual_system = np.column_stack([z.T @ z, folds.trait])
        return [
            _solve_ridge(
                dual_system[train_mask][:, np.append(train_mask, True)], penalties
            )
            @ z[:, train_mask].T
            for train_mask in ~folds.held_out
        ]

    def predict(block: pa.Table) -> pa.Table:
        effects = (fit_dual if len(folds.slots) < len(block) else fit_primal)(block)
        predictions = {
            (fold, strip): effects[fold] @ z for fold, strip, _, z in iter_tiles(block)
        }
        combined = np.hstack(list(predictions.values()))
        mean = combined.mean(axis=1)[:, None]
        stddev = combined.std(axis=1)[:, None]
        cells = [
            ((tile - mean) / np.where(stddev, stddev, 1)).tobytes()
            for tile in predictions.values()
        ]
        fold, strip = np.array(list(predictions), np.int32).T
        block_ids = pa.repeat(block["block"][0], len(cells))
        return to_table(
            fold=fold, strip=strip, block=block_ids, cells=pa.array(cells, pa.binary())
        )

    return predict


def _fit_stack_direct(
    blocks: GroupedData,
    predict: Callable[[pa.Table], pa.Table],
    folds: _Folds,
    origins: np.ndarray,
    penalties: np.ndarray,
) -> StackingResult:
    tiles = blocks.applyInArrow(predict, "fold int, strip int, block int, cells binary")
    strips = _concat_predictors(tiles, folds).checkpoint()
    weights, gains = _solve_stacking_weights(strips, folds, len(origins), penalties)
    return gains, lambda penalty_index: _loco_predictions(
        strips, folds, weights[:, penalty_index], origins
    )


def _fit_stack_iterative(
    blocks: GroupedData,
    predict: Callable[[pa.Table], pa.Table],
    folds: _Folds,
    origins: np.ndarray,
    penalties: np.ndarray,
) -> StackingResult:
    """Fit the stacking model for any number of predictors W, without forming a Gram matrix.

    A fold's weights are Wa, where (W'W + penalty) a equals the trait of its training samples. Each
    block contributes one term to W'Wa, so a pass transfers only a few values per sample and task.
    """
    n_samples = len(folds.slots)
    held_out = folds.held_out
    chromosomes = origins[:: len(penalties)]
    width = len(penalties) * n_samples
    train_mask = ~held_out[:, None]

    def pack_block_predictors(block: pa.Table) -> pa.Table:
        predictors = np.empty((len(penalties), n_samples))
        block_id = vector(block["block"][:1])
        for _, members, tile in _iter_predictors(predict(block).to_batches(), folds):
            predictors[:, members] = tile
        return to_table(
            chr=chromosomes[block_id].astype(np.int32),
            cells=to_binary_array(predictors[None]),
        )

    def apply_batch_gram(batch: pa.RecordBatch, duals: np.ndarray) -> np.ndarray:
        predictors = binary_to_numeric_matrix(batch["cells"]).reshape(-1, n_samples)
        return (duals.reshape(-1, n_samples) @ predictors.T @ predictors).reshape(
            duals.shape
        )

    def apply_gram(duals: np.ndarray) -> np.ndarray:
        return matrix_sum(
            predictors_df, width, partial(apply_batch_gram, duals=duals), duals.shape
        )

    def predict_loco(penalty_index: int) -> DataFrame:
        selected_duals = solution[:, penalty_index]

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = np.zeros((len(AUTOSOMES), n_samples))
            for (chromosome,), chr_batches in group_sorted_batches(
                slice_batches(batches, width), ["chr"]
            ):
                by_fold = sum_partition_terms(
                    apply_batch_gram(batch, selected_duals) for batch in chr_batches
                )
                partial_sums[np.not_equal(AUTOSOMES, chromosome)] += (
                    by_fold * held_out
                ).sum(axis=0)
            yield to_batch(
                chr=np.array(AUTOSOMES, np.int32), cells=to_binary_array(partial_sums)
            )

        def explode_predictions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, n_samples):
                yield to_batch(
                    chr=vector(batch["chr"]).repeat(n_samples),
                    slot=np.tile(folds.slots.astype(np.int32), len(batch)),
                    prediction=binary_to_numeric_matrix(batch["cells"]).ravel(),
                )

        coalesced_df = predictors_df.coalesce(task_count(predictors_df.sparkSession))
        sums = sum_packed_by_key(
            coalesced_df.mapInArrow(compute_partial_sums, "chr int, cells binary"),
            "chr",
        )
        return sums.mapInArrow(explode_predictions, _PREDICTIONS_SCHEMA)

    predictors_df = blocks.applyInArrow(
        pack_block_predictors, "chr int, cells binary"
    ).checkpoint()
    traits = (train_mask * folds.trait).repeat(len(penalties), axis=1)
    solution = _solve_conjugate_gradient(
        lambda a: apply_gram(a) * train_mask + penalties[:, None] * a, traits
    )
    predicted = (apply_gram(solution) * ~train_mask).sum(axis=0)
    return 2 * predicted @ folds.trait - (predicted**2).sum(axis=1), predict_loco


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a batch of positive definite systems, with each system's vector on the last axis."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    norm_sq = np.vecdot(residual, residual, keepdims=True)
    threshold = _TOLERANCE**2 * norm_sq
    for _ in range(_MAX_PASSES):
        unconverged = norm_sq > threshold
        if not unconverged.any():
            return solution
        product = matvec(direction)
        step = norm_sq / np.where(
            unconverged, np.vecdot(direction, product, keepdims=True), np.inf
        )
        solution = solution + step * direction
        residual = residual - step * product
        prev_norm_sq = norm_sq
        norm_sq = np.vecdot(residual, residual, keepdims=True)
        direction = residual + direction * norm_sq / np.where(
            unconverged, prev_norm_sq, np.inf
        )
    raise ArithmeticError(f"the stack didn't converge in {_MAX_PASSES} passes")


def _concat_predictors(tiles: DataFrame, folds: _Folds) -> DataFrame:
    """Concatenate all blocks' predictors into one ``fold, strip, cells`` row per fold and strip.

    Each partition covers only a few folds, which limits the partial sums it has to shuffle.
    """

    def concat_blocks(group: pa.Table) -> pa.Table:
        cells = binary_to_numeric_matrix(group.sort_by("block")["cells"]).reshape(1, -1)
        return to_table(
            fold=group["fold"][:1],
            strip=group["strip"][:1],
            cells=to_binary_array(cells),
        )

    n_strips = folds.strips[-1] + 1
    n_groups = folds.count * n_strips
    n_tasks = min(task_count(tiles.sparkSession, n_groups), n_groups)
    partition_id = F.expr(
        f"int((fold * {n_strips}L + strip) * {n_tasks} div {n_groups})"
    )
    groups = group_round_robin(
        tiles.withColumn("turn", partition_id), "turn", "fold", "strip", tasks=n_tasks
    )
    return groups.applyInArrow(concat_blocks, "fold int, strip int, cells binary")


def _iter_predictors(
    batches: Iterator[pa.RecordBatch], folds: _Folds
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the fold, sample indices and predictor matrix of each ``fold, strip`` row."""
    for batch in batches:
        keys = vector(batch["fold"]).tolist(), vector(batch["strip"]).tolist()
        for fold, strip, cells in zip(*keys, batch["cells"]):
            members = folds.members(strip, fold)
            yield fold, members, np.frombuffer(cells.as_buffer()).reshape(
                -1, len(members)
            )


def _solve_stacking_weights(
    strips: DataFrame, folds: _Folds, n_predictors: int, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return predictor weights by fold and penalty, and the squared error reduction per penalty.

    A fold's error can be computed from its own normal equations, so a single pass is enough.
    """
    bands = list(spans(n_predictors, _ROWS_PER_BAND))

    def sum_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (fold,), fold_batches in group_sorted_batches(batches, ["fold"]):
            total = sum_partition_terms(
                folds.products(*args)
                for _, *args in _iter_predictors(fold_batches, folds)
            )
            for band, rows in enumerate(bands):
                keys = np.array([[fold], [band]], np.int32)
                cells = total[rows].reshape(1, -1)
                yield pa.record_batch(
                    [*keys, to_binary_array(cells)], ["fold", "band", "cells"]
                )

    def solve_fold(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        train_sums, test_sums = np.zeros((2, n_predictors, n_predictors + 1))
        for batch in batches:
            for fold, band, cells in zip(
                batch["fold"], vector(batch["band"]), batch["cells"]
            ):
                target = test_sums if fold == key[0] else train_sums
                target[bands[band]] += np.frombuffer(cells.as_buffer()).reshape(
                    -1, n_predictors + 1
                )
        weights = _solve_ridge(train_sums, penalties)
        gains = 2 * weights @ test_sums[:, -1] - (
            (weights @ test_sums[:, :-1]) * weights
        ).sum(axis=1)
        cells = to_binary_array(np.column_stack([weights, gains]).reshape(1, -1))
        yield to_batch(held_out=pa.repeat(key[0], 1), cells=cells)

    sums = sum_packed_by_key(
        strips.mapInArrow(sum_normal_equations, "fold int, band int, cells binary"),
        "fold",
        "band",
    )
    replicated_df = sums.selectExpr(
        "*", f"explode(sequence(0, {folds.count - 1})) as held_out"
    )
    by_fold = group_round_robin(replicated_df, "held_out", tasks=folds.count)
    solutions = (
        by_fold.applyInArrow(solve_fold, "held_out int, cells binary")
        .toArrow()
        .sort_by("held_out")
    )
    results = binary_to_numeric_matrix(solutions["cells"]).reshape(
        folds.count, len(penalties), n_predictors + 1
    )
    return results[..., :-1], results[..., -1].sum(axis=0)


def _loco_predictions(
    strips: DataFrame, folds: _Folds, weights: np.ndarray, origins: np.ndarray
) -> DataFrame:
    """Return each sample's LOCO predictions; ``origins`` gives the autosome of each predictor."""
    autosomes = np.array(AUTOSOMES, np.int32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, members, predictors in _iter_predictors(batches, folds):
            yield to_batch(
                chr=autosomes.repeat(len(members)),
                slot=np.tile(folds.slots[members].astype(np.int32), len(autosomes)),
                prediction=(
                    (weights[fold] * (origins != autosomes[:, None])) @ predictors
                ).ravel(),
            )

    return strips.mapInArrow(predict, _PREDICTIONS_SCHEMA)


def _write_loco_residuals(predictions: DataFrame, null_model: NullModel) -> str:
    """Write each autosome's covariate-adjusted LOCO residuals and return the output directory."""
    output_dir = storage.qualify_path(
        new_scratch_dir(predictions.sparkSession, "remainders")
    )

    def write_residuals(group: pa.Table) -> pa.Table:
        residuals = null_model.residuals - vector(group.sort_by("slot")["prediction"])
        storage.write_bytes(
            f"{output_dir}/{group['chr'][0]}",
            null_model.unexplained(residuals[None]).tobytes(),
        )
        return group.select(["chr"])[:1]

    written_df = group_round_robin(predictions, "chr").applyInArrow(
        write_residuals, "chr int"
    )
    written_df.write.format("noop").mode("append").save()
    return output_dir


def whole_genome_scan(
    imputed: Imputed, model: WholeGenomeModel, *columns: str
) -> DataFrame:
    """Run the score test on each current autosomal record, keeping ``site_key, chr`` and ``columns``.

    Falls back to the standard score test if the model has no predictions.
    """
    width = imputed.width
    null_model = model.fixed
    residuals_dir = model.folder

    def load_loco_model(chromosome: int) -> NullModel:
        residuals = _load_vector(f"{residuals_dir}/{chromosome}")
        return replace(
            null_model,
            residuals=residuals,
            dispersion=residuals @ residuals / len(residuals),
        )

    def test_by_chromosome(chromosome: pa.Array, probs: pa.Array) -> pa.Array:
        chr_codes = vector(chromosome)
        if residuals_dir is None or not len(chr_codes):
            return to_arrow(compute_site_tests(probs, width, null_model))
        results = [
            to_arrow(
                compute_site_tests(
                    probs.filter(chr_codes == code), width, load_loco_model(code)
                )
            )
            for code in np.unique(chr_codes)
        ]
        return pa.concat_arrays(results).take(
            chr_codes.argsort(kind="stable").argsort()
        )

    test = batch_udf(test_by_chromosome, TEST_SCHEMA, 3 * width)("chr", "probs").alias(
        "test"
    )
    results_df = imputed.per_site("chr", *columns, test, where=F.expr(IS_AUTOSOME))
    return results_df.select("site_key", "chr", *columns, "test.*")


@lru_cache(len(AUTOSOMES))
def _load_vector(path: str) -> np.ndarray:
    return np.frombuffer(storage.read_bytes(path))
