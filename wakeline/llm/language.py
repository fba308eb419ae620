"""Language identification using rank-order n-gram profiles.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks the most frequent
character n-grams of a text or language. Each text is assigned the language whose profile has the
smallest out-of-place distance from its own.

N-grams are one to three characters of a lowercased word padded with a space on each side. Each is
packed into a single integer, using 21 bits per character.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import find
from wakeline.llm.resources import limit_batch_bytes
from wakeline.plans.grouping import aggregate

register_module_by_value(__name__)

UNDETERMINED = "und"
DEFAULT_MIN_SCORE = 0.35
"""With profiles of 400 n-grams, prose scores above 0.4 in a trained language and about 0.25 in any other."""

_SPACE_CODE_POINT = ord(" ")
_CHARACTER_BITS = 21
_CHUNK_CHARACTERS = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """The `ranks` of the sorted `grams` in each of the `languages`; -1 for n-grams outside a language's top `size`."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, text: str | None) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum distance. Ties are broken by name."""
        ngrams, counts = count_ngrams(text or "")
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        indices, is_known = find(profile, self.grams)
        ranks = self.ranks[indices]
        rank_differences = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(
            is_known[:, None] & (ranks >= 0), rank_differences, self.size
        ).sum(axis=0)
        nearest = int(distances.argmin())
        return self.languages[nearest], 1.0 - float(distances[nearest]) / (
            len(profile) * self.size
        )


def train_profiles(
    labelled_docs: DataFrame, size: int = 400, max_languages: int = 300
) -> LanguageProfiles:
    """Build a profile of the top `size` n-grams in the `text` of each `lang`. Ties are broken by n-gram value.

    Rows with a null in either column are skipped, and duplicate rows are each counted. If no labelled text has letters,
    the result has no languages. Profiles are sent to every task, so more than `max_languages` labels raises ValueError.
    """
    limit_batch_bytes(labelled_docs.sparkSession)
    examples = labelled_docs.selectExpr("string(lang) AS lang", "text").dropna()
    counts = examples.mapInArrow(
        _count_ngrams_by_language, "lang STRING, gram BIGINT, n BIGINT"
    )
    ranked = aggregate(counts, ["lang", "gram"], n="sum(n)").selectExpr(
        "lang",
        "gram",
        "row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram) AS place",
    )
    top_ngrams = (
        ranked.where(f"place <= {size}").limit(max_languages * size + 1).toArrow()
    )
    languages, language_indices = np.unique(
        top_ngrams["lang"].to_pylist(), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; clean the labels or raise max_languages"
        )
    ngrams, ngram_indices = np.unique(
        top_ngrams["gram"].to_numpy(), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    ranks[ngram_indices, language_indices] = top_ngrams["place"].to_numpy() - 1
    return LanguageProfiles(tuple(languages.tolist()), ngrams, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1 to each row, based only on its full `text`.

    Null texts and texts without letters get `und` with score 0, as do all texts if there are no profiles. Existing
    columns with those names are replaced, and all others pass through. No shuffle is needed, and empty input
    produces an empty result.
    """
    limit_batch_bytes(docs.sparkSession)
    prediction = _predict_language(profiles, col("text"))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = DEFAULT_MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in `languages` with a score of at least `min_score`.

    `languages` defaults to all profiled languages; requesting one without a profile raises ValueError. Texts without
    letters are always dropped. If there are no profiles at all, every other row is kept.
    """
    if not profiles.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    allowed = set(profiles.languages if languages is None else languages)
    if unknown := allowed - set(profiles.languages):
        raise ValueError(f"there is no profile of {sorted(unknown)}")
    limit_batch_bytes(docs.sparkSession)
    prediction = _predict_language(profiles, col("text"))
    return docs.where(
        prediction["lang_pred"].isin(sorted(allowed - {UNDETERMINED}))
        & (prediction["score"] >= min_score)
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of `text` and their counts. Long texts are processed in chunks."""
    padded = f" {text.lower()}  "
    chunk_counts = [
        np.unique(
            _extract_ngrams(padded[start : start + _CHUNK_CHARACTERS + 2]),
            return_counts=True,
        )
        for start in range(0, len(padded) - 2, _CHUNK_CHARACTERS)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _extract_ngrams(text: str) -> np.ndarray:
    """Return the packed n-grams starting at every position except the last two."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    characters = np.where(is_letter, code_points, _SPACE_CODE_POINT).astype(np.int64)
    unigrams = characters[:-2]
    bigrams = unigrams << _CHARACTER_BITS | characters[1:-1]
    trigrams = bigrams << _CHARACTER_BITS | characters[2:]
    first_is_letter = is_letter[:-2]
    second_is_letter = is_letter[1:-1]
    return np.concatenate(
        [
            unigrams.compress(first_is_letter),
            bigrams.compress(first_is_letter | second_is_letter),
            trigrams.compress(second_is_letter),
        ]
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by("lang", use_threads=False)
            .aggregate([("text", "list")])
        )
        for language, texts in zip(grouped["lang"], grouped["text_list"]):
            ngrams, counts = count_ngrams(" ".join(texts.as_py()))
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _predict_language(profiles: LanguageProfiles, text: Column) -> Column:
    @arrow_udf("lang_pred STRING, score DOUBLE")
    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = [profiles.closest(text) for text in texts.to_pylist()]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return predict_batch(text)
