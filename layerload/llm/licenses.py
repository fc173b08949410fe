"""Detect licence notices anywhere in a text using MinHash LSH over sliding windows. Uses only Spark built-ins.

Templates are split into passages of 8 word shingles, and texts into windows of 16 with a stride of 8, so a copy of a
passage always fits within one window. If a text contains a contiguous fraction of a template, it contains at least that
fraction of one of its passages, which gives a lower bound on the Jaccard similarity of that passage and its window.
Each passage uses enough bands to collide at that bound with the required probability. Every candidate template is then
verified by its exact shingle containment in the full text. Templates in the same family are ranked against each other
only where their matches overlap.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerload.functions.evaluation import evaluate_once
from layerload.llm.frames import broadcast_if_small, scratch_tables
from layerload.llm.license_templates import TEMPLATES, Template
from layerload.session import materialize, create_small_df

SHINGLE_WORDS = 3
PASSAGE_SHINGLES = 8
WINDOW_SHINGLES = 2 * PASSAGE_SHINGLES

# Limits the broadcast index to about a million rows.
MAX_TEMPLATE_CHARS = 1_000_000

# Two rows per band yield fewer false positives than one, so use two whenever at most this many bands are needed.
_MAX_TWO_ROW_BANDS = 128

_MATCHES_SCHEMA = "array<struct<license: string, containment: double, near_word: int>>"


def choose_lsh_params(
    num_shingles: int, containment: float, miss_probability: float
) -> tuple[int, int]:
    """Return (rows per band, number of bands) for a passage with ``num_shingles`` distinct shingles."""
    min_overlap = math.ceil(containment * num_shingles - 1e-9)
    similarity = min_overlap / (WINDOW_SHINGLES + num_shingles - min_overlap)
    one_row_bands, two_row_bands = (
        math.ceil(math.log(miss_probability) / math.log1p(-(similarity**rows)))
        for rows in (1, 2)
    )
    return (
        (2, two_row_bands)
        if two_row_bands <= _MAX_TWO_ROW_BANDS
        else (1, one_row_bands)
    )


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``, an ordered array of shingle hashes. Case and punctuation are ignored."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    starts = F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(F.get("words", start + i) for i in range(SHINGLE_WORDS))
        ),
    )
    tokenized_df = (
        df.withColumn("words", evaluate_once(words))
        .drop("text")
        .filter(F.size("words") >= SHINGLE_WORDS)
    )
    return tokenized_df.withColumn("shingles", evaluate_once(hashes)).drop("words")


def _explode_shingle_windows(length: int) -> Column:
    """Emit one row per passage-length stride, with its offset (``at``) and up to ``length`` shingles (``stretch``)."""
    starts = F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(PASSAGE_SHINGLES))
    return F.inline(
        F.transform(
            starts,
            lambda start: F.struct(
                start.alias("at"),
                F.slice("shingles", start + 1, length).alias("stretch"),
            ),
        )
    )


def _with_minhashes(windows_df: DataFrame, num_bands: Column) -> DataFrame:
    """Return one row per shingle window and ``band``, with two MinHash values in ``first`` and ``second``."""
    # Plain columns let Spark use codegen for hashing. Padding a short window with a duplicate preserves its MinHash.
    shingle_cols = {
        f"shingle_{i}": F.coalesce(F.get("stretch", i), F.get("stretch", 0))
        for i in range(WINDOW_SHINGLES)
    }
    banded_df = (
        windows_df.withColumns(shingle_cols)
        .drop("stretch")
        .withColumn("band", F.explode(F.sequence(F.lit(1), num_bands)))
    )
    seeds = {"first": F.col("band"), "second": -F.col("band")}
    minhashes = {
        name: F.least(*(F.xxhash64(seed, column) for column in shingle_cols))
        for name, seed in seeds.items()
    }
    return banded_df.withColumns(minhashes).drop(*shingle_cols)


def _with_containment(
    hits_df: DataFrame, output_col: str, *group_cols: str
) -> DataFrame:
    """Add each group's containment: its number of distinct matched shingles divided by the template's ``size``."""
    group_window = Window.partitionBy(*group_cols)
    ranked_df = hits_df.withColumn(
        output_col, F.dense_rank().over(group_window.orderBy("shingle"))
    )
    return ranked_df.withColumn(
        output_col, F.max(output_col).over(group_window) / F.col("size")
    )


def _with_notice_ids(hits_df: DataFrame) -> DataFrame:
    """Assign a ``notice`` ID to each run of hits that follows template order with no gap longer than the template."""
    template_window = Window.partitionBy("row", "template").orderBy("at")
    is_in_order = F.col("last_offset") > F.lag("first_offset").over(template_window)
    is_within_gap = F.col("at") - F.lag("at").over(template_window) <= F.col("size")
    flagged_df = hits_df.withColumn("goes_on", is_in_order & is_within_gap)
    return flagged_df.withColumn(
        "notice", F.count_if(~F.col("goes_on")).over(template_window)
    )


@dataclass(frozen=True)
class LicenseScanner:
    """Finds templates whose three-word shingle containment in a text is at least ``containment``.

    A contiguous notice that meets the threshold is missed with probability at most ``miss_probability``. Every
    reported match is verified exactly.
    """

    templates: Sequence[Template] = TEMPLATES
    containment: float = 0.8
    miss_probability: float = 1e-4
    doc_id: str = "doc_id"
    text: str = "text"

    def __post_init__(self):
        if (
            not 0
            < sum(len(template.text) for template in self.templates)
            <= MAX_TEMPLATE_CHARS
        ):
            raise ValueError(
                f"the templates must hold between 1 and {MAX_TEMPLATE_CHARS} characters"
            )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``matches``, sorted by ``license``, for each input row.

        Each match includes its ``containment`` and ``near_word``: the start of the window with the most collisions or,
        if that window does not overlap the notice, of the window in which the notice begins.

        A notice is suppressed only where it overlaps a stronger match in its family, and each licence is listed once.
        Null texts and texts under three words have no matches. Texts are never truncated. Each row is matched on its
        own text, even if its ID is null or duplicated. Empty input yields empty output, and other columns are ignored.
        """
        spark = docs.sparkSession
        keyed_df = docs.select(
            F.col(self.doc_id).alias("doc_id"), F.col(self.text).alias("text")
        )
        keyed_df = keyed_df.withColumn("row", F.xxhash64("doc_id", "text"))
        template_rows = [
            {"template": index, **template._asdict()}
            for index, template in enumerate(self.templates)
        ]
        with scratch_tables(spark) as store:
            template_texts_df = create_small_df(
                spark,
                template_rows,
                "template int, license string, family string, text string",
            )
            templates_df = store(_with_shingles(template_texts_df))
            if templates_df.count() < len(template_rows):
                raise ValueError(f"every template needs at least {SHINGLE_WORDS} words")
            candidates_df = store(self._retrieve(keyed_df.drop("doc_id"), templates_df))
            candidate_docs = keyed_df.drop("doc_id").join(
                broadcast_if_small(candidates_df.select("row")), "row", "left_semi"
            )
            matches_df = materialize(
                self._verify(
                    candidate_docs.dropDuplicates(["row"]), candidates_df, templates_df
                )
            )
        matches_or_empty = F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA))
        return (
            keyed_df.drop("text")
            .join(matches_df, "row", "left")
            .select("doc_id", matches_or_empty.alias("matches"))
        )

    def _retrieve(self, docs: DataFrame, templates_df: DataFrame) -> DataFrame:
        """Return the candidate (``row``, ``template``) pairs that collide in any LSH band, with ``near_word``."""
        passage_sizes = range(1, PASSAGE_SHINGLES + 1)
        lsh_params = [
            choose_lsh_params(size, self.containment, self.miss_probability)
            for size in passage_sizes
        ]
        rows_per_band, num_bands = (
            F.element_at(F.lit(list(values)), F.col("size"))
            for values in zip(*lsh_params, strict=True)
        )
        passages_df = templates_df.select(
            "template", _explode_shingle_windows(PASSAGE_SHINGLES)
        )
        index_df = _with_minhashes(
            passages_df.withColumn("size", F.size(F.array_distinct("stretch"))),
            num_bands,
        )
        index_df = index_df.select(
            "template",
            "band",
            "first",
            F.when(rows_per_band == 2, F.col("second")).alias("needed"),
        )

        # A window that shares no shingle with any template cannot collide, so skip computing its signature.
        windows_df = _with_shingles(docs).select(
            "row", _explode_shingle_windows(WINDOW_SHINGLES)
        )
        windows_df = windows_df.filter(
            f"exists(stretch, shingle -> {_is_template_shingle(templates_df)})"
        )
        signatures_df = _with_minhashes(
            windows_df, F.lit(max(band_count for _, band_count in lsh_params))
        )
        collisions_df = signatures_df.join(
            F.broadcast(index_df), ["band", "first"]
        ).filter("needed IS NULL OR needed = second")
        best_window_start = F.max_by("at", F.struct("count", -F.col("at"))).alias(
            "near_word"
        )
        return (
            collisions_df.groupBy("row", "template", "at")
            .count()
            .groupBy("row", "template")
            .agg(best_window_start)
        )

    def _verify(
        self,
        candidate_docs: DataFrame,
        candidates_df: DataFrame,
        templates_df: DataFrame,
    ) -> DataFrame:
        template_size = F.size(F.array_distinct("shingles")).alias("size")
        template_shingles_df = (
            templates_df.select(
                "template",
                "license",
                "family",
                template_size,
                F.posexplode("shingles").alias("offset", "shingle"),
            )
            .groupBy("template", "license", "family", "size", "shingle")
            .agg(
                F.min("offset").alias("first_offset"),
                F.max("offset").alias("last_offset"),
            )
        )
        doc_shingles_df = _with_shingles(candidate_docs).select(
            "row", F.posexplode("shingles").alias("at", "shingle")
        )
        hits_df = (
            doc_shingles_df.join(F.broadcast(template_shingles_df), "shingle")
            .join(candidates_df, ["row", "template"])
            .repartition("row")
        )
        hits_df = _with_containment(hits_df, "containment", "row", "template").filter(
            F.col("containment") >= self.containment
        )
        hits_df = _with_containment(
            _with_notice_ids(hits_df), "share", "row", "template", "notice"
        )

        family_window = Window.partitionBy("row", "family")
        position_window = Window.partitionBy("row", "family", "at")
        notice_window = Window.partitionBy("row", "template", "notice")
        position = F.col("at")
        notice_containment = F.col("share")
        collision_start = F.when(
            (position - F.col("near_word")).between(0, WINDOW_SHINGLES - 1),
            F.col("near_word"),
        )
        near_word = F.coalesce(
            F.min(collision_start), F.min(position - position % PASSAGE_SHINGLES)
        )
        return (
            hits_df.withColumn(
                "leads",
                (notice_containment >= self.containment)
                & (
                    notice_containment
                    == F.max(notice_containment).over(position_window)
                ),
            )
            .withColumn("stands", F.bool_and("leads").over(notice_window))
            .withColumn("taken", F.bool_or("stands").over(position_window))
            .withColumn("best", F.max("containment").over(family_window))
            # A fragmented notice has no single position, so rank it by document-level containment.
            .filter("stands OR (containment = best AND NOT taken)")
            .groupBy("row", "license")
            .agg(
                F.max("containment").alias("containment"), near_word.alias("near_word")
            )
            .groupBy("row")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("license", "containment", "near_word"))
                ).alias("matches")
            )
        )


def _is_template_shingle(templates_df: DataFrame) -> str:
    """Build a SQL predicate that looks up ``shingle`` in a hash set of all template shingles."""
    template_shingles = sorted(
        {
            shingle
            for row in templates_df.select("shingles").collect()
            for shingle in row.shingles
        }
    )
    return f"shingle IN ({', '.join(f'{shingle}L' for shingle in template_shingles)})"
