"""Detect licence declarations with a trained paragraph classifier.

A multinomial logistic regression over word 1- to 3-grams classifies each paragraph as a licence
family, ``unknown`` (a declaration of some other licence) or ``none``. It is trained on paraphrased
templates embedded in a bounded sample of corpus prose, and calibrated on a holdout set. A family
is reported only if it meets the probability threshold and one of its templates matches; other
declarations are ``unknown``. Multiple notices in a paragraph would split its probability mass, so
each notice is also classified separately. The corpus is not shuffled.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from difflib import Match, SequenceMatcher
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftloom.llm.arrays import (
    factorize_rows,
    sizes_to_offsets,
    list_parent_indices,
    pair_hash,
    is_run_start,
)
from shiftloom.llm.license_templates import (
    NON_LICENSE_MENTIONS,
    GENERIC_DECLARATIONS,
    SYNONYMS,
    TEMPLATES,
)
from shiftloom.llm.tables import drop_null_doc_ids, oversample_by_hash, select_texts
from shiftloom.llm.tasks import Columns, Record, broadcast, map_partitions
from shiftloom.llm.words import ALPHANUMERIC, TokenizedTexts, text_batches
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

NONE, UNKNOWN = "none", "unknown"

_FINDING_TYPE = (
    "struct<paragraph: int, license: string, predicted: string, probability: double,"
    " template_match: double>"
)
_PROSE_LENGTH_RANGE = (20, 2000)
_HOLDOUT_FRACTION = 0.2
_INSERTED_WORDS = 2
_CONJUNCTIONS = ("and", "or")
_SYNONYMS_BY_WORD = {word: group for group in SYNONYMS for word in group}


@dataclass(frozen=True)
class LicenseTrainingConfig:
    """Training data settings and confidence thresholds for the classifier."""

    templates: Mapping[str, Sequence[str]] = field(default_factory=TEMPLATES.copy)
    prose_paragraphs: int = 2000
    """Maximum number of corpus paragraphs to sample by hash as ``none`` examples."""
    examples_per_family: int = 150
    min_probability: float = 0.6
    min_template_match: float = 0.75
    """Minimum fraction of a template's words that a paragraph must contain in order."""
    seed: int = 0


@dataclass(frozen=True)
class NgramFeatures:
    """Binary paragraph features over a fixed vocabulary of word 1- to 3-grams."""

    hashes: pa.Array

    @classmethod
    def of(cls, texts: list[str]) -> NgramFeatures:
        """Build the feature vocabulary from the n-grams in ``texts``."""
        ngrams = _extract_ngrams([text.encode() for text in texts], None)[1]
        return cls(pa.array(np.unique(ngrams)))

    def find(self, paragraphs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (paragraph index, feature index) pairs in ascending order."""
        paragraph_ids, ngrams = _extract_ngrams(paragraphs, self.hashes)
        feature_ids = pc.index_in(ngrams, self.hashes).to_numpy().astype(np.int64)
        unique_rows = factorize_rows(paragraph_ids, feature_ids)[0]
        return paragraph_ids[unique_rows], feature_ids[unique_rows]


class _TemplateMatch(NamedTuple):
    """A template match within a paragraph. Better matches compare greater."""

    evidence: int
    """Number of matched licence-specific keywords minus the number of intervening words."""
    match: float
    family: str
    naming: list[int]
    positions: list[int]


@dataclass(frozen=True)
class _Template:
    """A tokenised template. ``naming`` holds its keywords: words in no generic declaration."""

    family: str
    words: list[str]
    naming: set[str]

    def find(self, words: list[str], min_score: float) -> _TemplateMatch | None:
        """Return a match if ``words`` contains enough of the template's words and keywords."""
        min_keywords = min_score * len(self.naming)
        if len(self.naming.intersection(words)) < min_keywords:
            return None
        runs = _runs(self.words, words)
        score = sum(run.size for run in runs if run.size > 1) / len(self.words)
        runs = [
            run for run in runs if run.size > 1 or words[run.b - 1] in _CONJUNCTIONS
        ]
        matched = [pos for run in runs for pos in range(run.b, run.b + run.size)]
        keyword_positions = [pos for pos in matched if words[pos] in self.naming]
        if score < min_score or len(keyword_positions) < max(min_keywords, 1):
            return None
        gaps = (range(left + 1, right) for left, right in pairwise(matched))
        inserted = [pos for gap in gaps if len(gap) <= _INSERTED_WORDS for pos in gap]
        intervening = (
            set(range(keyword_positions[0], keyword_positions[-1]))
            .difference(matched)
            .union(inserted)
        )
        evidence = len(keyword_positions) - len(intervening)
        return _TemplateMatch(
            evidence, score, self.family, keyword_positions, sorted(matched + inserted)
        )


@dataclass(frozen=True)
class LicenseClassifier:
    """A fitted model whose size depends only on the templates. The first class is ``none``."""

    features: NgramFeatures
    classes: Sequence[str]
    weights: np.ndarray
    intercepts: np.ndarray
    settings: LicenseTrainingConfig
    temperature: float = 1.0

    def probabilities(self, paragraphs: list[bytes]) -> np.ndarray:
        """Return one row of class probabilities per paragraph."""
        paragraph_ids, feature_ids = self.features.find(paragraphs)
        starts = np.flatnonzero(is_run_start(paragraph_ids))
        logits = np.tile(self.intercepts, (len(paragraphs), 1))
        logits[paragraph_ids[starts]] += np.add.reduceat(
            self.weights[feature_ids], starts
        )
        exp_logits = np.exp(
            (logits - logits.max(axis=1, keepdims=True)) / self.temperature
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def declarations(self, paragraphs: list[bytes]) -> Iterator[tuple[int, Record]]:
        """Yield (index, finding) pairs for paragraphs whose ``none`` probability is below 0.5."""
        probabilities = self.probabilities(paragraphs)
        cache = {}
        for idx in np.flatnonzero(probabilities[:, 0] < 0.5):
            if paragraphs[idx] not in cache:
                cache[paragraphs[idx]] = self._judge(
                    paragraphs[idx], probabilities[idx]
                )
            yield from ((idx, finding) for finding in cache[paragraphs[idx]])

    def _judge(self, paragraph: bytes, probabilities: np.ndarray) -> list[Record]:
        text = paragraph.decode(errors="replace")
        paragraph_finding = self._judge_whole(text, probabilities)
        findings_by_license = {}
        for _, finding in sorted(
            self._confirmed_notices(text), key=lambda notice: notice[0]
        ):
            findings_by_license.setdefault(finding["license"], finding)
        if paragraph_finding["license"] != UNKNOWN or not findings_by_license:
            findings_by_license[paragraph_finding["license"]] = paragraph_finding
        return list(findings_by_license.values())

    def _confirmed_notices(self, text: str) -> Iterator[tuple[int, Record]]:
        """Yield (position, finding) for each notice that is confirmed when classified alone.

        A confirmed notice's keywords are masked so that an LGPL notice does not also match the GPL.
        Generic words such as "licensed under" can be shared by several notices.
        """
        words = _canonicalise_words(text)
        min_score = self.settings.min_template_match
        while True:
            notices = (template.find(words, min_score) for template in self._templates)
            for notice in sorted(filter(None, notices), reverse=True):
                notice_text = " ".join(words[pos] for pos in notice.positions).encode()
                probability = self.probabilities([notice_text])[
                    0, self.classes.index(notice.family)
                ]
                finding = self._finding(notice.family, float(probability), notice.match)
                if finding["license"] != UNKNOWN:
                    break
            else:
                return
            yield notice.naming[0], finding
            for pos in notice.naming:
                words[pos] = ""

    @cached_property
    def _templates(self) -> list[_Template]:
        generic_words = set(_canonicalise_words(" ".join(GENERIC_DECLARATIONS)))
        return [
            _Template(family, words, set(words) - generic_words or set(words))
            for family, texts in self.settings.templates.items()
            for words in map(_canonicalise_words, texts)
        ]

    def _judge_whole(self, text: str, probabilities: np.ndarray) -> Record:
        best_idx = 1 + probabilities[1:].argmax()
        family = self.classes[best_idx]
        probability = float(probabilities[best_idx])
        templates = self.settings.templates.get(family, ())
        match_score = max(
            (score_template_match(template, text) for template in templates),
            default=0.0,
        )
        return self._finding(family, probability, match_score)

    def _finding(self, family: str, probability: float, match_score: float) -> Record:
        is_confirmed = (
            probability >= self.settings.min_probability
            and match_score >= self.settings.min_template_match
        )
        return {
            "license": family if is_confirmed else UNKNOWN,
            "predicted": family,
            "probability": probability,
            "template_match": match_score,
        }


def scan_licenses(docs: DataFrame, classifier: LicenseClassifier) -> DataFrame:
    """Return ``doc_id``, ``license``, ``licenses`` and ``findings`` for each document.

    Each line is treated as a paragraph and classified in full. A paragraph that declares a licence
    produces one finding per confirmed family, or one ``unknown`` finding if none is confirmed.

    ``licenses`` lists the confirmed families in order of appearance. ``license`` is the first of
    them, ``unknown`` if no finding is confirmed, or ``none`` if there are no findings (including
    for empty or null text).
    """
    classifier_bc = broadcast(docs.sparkSession, classifier)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        doc_lines = [text.split(b"\n") for text in batch["text"].to_pylist()]
        sizes = list(map(len, doc_lines))
        doc_indices = list_parent_indices(sizes)
        offsets = sizes_to_offsets(sizes)
        findings = [[] for _ in doc_lines]
        for idx, finding in classifier_bc.value.declarations(
            [line for lines in doc_lines for line in lines]
        ):
            findings[doc_indices[idx]].append(
                {"paragraph": idx - offsets[doc_indices[idx]], **finding}
            )
        return {"doc_id": batch["doc_id"], "findings": findings}

    schema = f"doc_id long, findings array<{_FINDING_TYPE}>"
    findings_df = map_partitions(
        select_texts(docs),
        lambda batches: map(scan_batch, text_batches(batches)),
        schema,
    )
    licenses = F.array_remove(F.array_distinct("findings.license"), UNKNOWN)
    license = F.coalesce(F.get(licenses, 0), F.get("findings.license", 0), F.lit(NONE))
    return findings_df.select(
        "doc_id", license.alias("license"), licenses.alias("licenses"), "findings"
    )


def train_license_classifier(
    docs: DataFrame, config: LicenseTrainingConfig = LicenseTrainingConfig()
) -> LicenseClassifier:
    """Fit and calibrate a classifier. ``docs`` supplies non-licence prose and may be empty."""
    rng = random.Random(config.seed)
    notices = _generate_notices(config, rng)
    features = NgramFeatures.of([text.replace("{}", "") for text, _ in notices])
    examples = _generate_examples(notices, _sample_prose(docs, config), rng)
    holdout_size = int(_HOLDOUT_FRACTION * len(examples))
    holdout_set = examples[:holdout_size]
    train_set = examples[holdout_size:]

    classes = [NONE, UNKNOWN, *config.templates]
    model_params = _fit(docs.sparkSession, features, classes, train_set)
    classifier = LicenseClassifier(features, classes, *model_params, config)
    paragraphs, labels = zip(*holdout_set)
    label_indices = np.arange(len(labels)), [classes.index(label) for label in labels]
    candidates = (
        replace(classifier, temperature=value) for value in np.geomspace(0.25, 4, 17)
    )
    return max(
        candidates,
        key=lambda model: np.log(
            model.probabilities([*paragraphs])[label_indices]
        ).sum(),
    )


def score_template_match(template: str, paragraph: str) -> float:
    """Return the fraction of template words matched in order, in runs of at least two words."""
    template_words = _canonicalise_words(template)
    runs = _runs(template_words, _canonicalise_words(paragraph))
    return sum(run.size for run in runs if run.size > 1) / len(template_words)


def _runs(template_words: list[str], words: list[str]) -> list[Match]:
    return SequenceMatcher(
        None, template_words, words, autojunk=False
    ).get_matching_blocks()


def _canonicalise_words(text: str) -> list[str]:
    return [_SYNONYMS_BY_WORD.get(word, [word])[0] for word in _words(text)]


def _extract_ngrams(
    paragraphs: list[bytes], vocabulary: pa.Array | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of each 1- to 3-gram.

    If ``vocabulary`` is given, only n-grams in it are kept and extended.
    """
    words = TokenizedTexts.of(paragraphs, ALPHANUMERIC)
    hashes = words.hashes()
    paragraph_ids = np.append(list_parent_indices(words.counts), -1)
    end_positions = np.arange(len(hashes))
    ngrams = hashes
    results = []
    for _ in range(3):
        if vocabulary is not None:
            known_rows = np.flatnonzero(pc.is_in(ngrams, vocabulary))
            end_positions = end_positions[known_rows]
            ngrams = ngrams[known_rows]
        results.append((paragraph_ids[end_positions], ngrams))
        can_extend = paragraph_ids[end_positions + 1] == paragraph_ids[end_positions]
        end_positions = end_positions[can_extend] + 1
        ngrams = pair_hash(ngrams[can_extend], hashes[end_positions])
    return tuple(map(np.concatenate, zip(*results)))


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+|\{\}", text.lower())


def _sample_prose(docs: DataFrame, config: LicenseTrainingConfig) -> list[str]:
    """Sample corpus paragraphs, excluding any that share a trigram with a licence declaration."""
    doc_hash = F.xxhash64("doc_id", F.lit(config.seed))
    docs = oversample_by_hash(
        drop_null_doc_ids(docs), doc_hash, config.prose_paragraphs
    )
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line"), "doc_id")
    eligible_lines = lines.filter(F.octet_length("line").between(*_PROSE_LENGTH_RANGE))
    sort_key = F.xxhash64("doc_id", "line", F.lit(config.seed)).alias("order")
    candidates = eligible_lines.select(sort_key, "line").distinct()
    sample = candidates.orderBy("order", "line").limit(config.prose_paragraphs)
    declarations = [
        *GENERIC_DECLARATIONS,
        *(t for family in config.templates.values() for t in family),
    ]
    license_trigrams = {
        trigram for text in declarations for trigram in _iter_trigrams(text)
    }
    lines = [row[0] for row in sample.select(F.make_valid_utf8("line")).collect()]
    return [line for line in lines if license_trigrams.isdisjoint(_iter_trigrams(line))]


def _iter_trigrams(text: str) -> Iterator[tuple[str, ...]]:
    words = _words(text)
    return zip(words, words[1:], words[2:])


def _generate_notices(
    config: LicenseTrainingConfig, rng: random.Random
) -> list[tuple[str, str]]:
    """Generate paraphrased licence declarations with their class labels."""

    def paraphrase(text: str) -> str:
        words = _words(text)
        if len(words) > 20:
            del words[rng.randrange(len(words))]
        return " ".join(
            (
                rng.choice(_SYNONYMS_BY_WORD.get(word, [word]))
                if rng.random() < 0.4
                else word
            )
            for word in words
        )

    labelled_templates = [
        *config.templates.items(),
        *3 * [(UNKNOWN, GENERIC_DECLARATIONS)],
    ]
    return [
        (paraphrase(rng.choice(texts)), label)
        for label, texts in labelled_templates
        for _ in range(config.examples_per_family)
    ]


def _generate_examples(
    notices: list[tuple[str, str]], prose: list[str], rng: random.Random
) -> list[tuple[bytes, str]]:
    """Return shuffled, labelled examples: standalone notices, notices in prose, and plain prose."""
    prose = [*prose, *20 * (*NON_LICENSE_MENTIONS, "")]

    def add_context(notice: str) -> str:
        prefix, suffix = (
            rng.choice(prose) if rng.random() < 0.3 else "" for _ in range(2)
        )
        return " ".join([prefix, notice.replace("{}", "unlisted"), suffix])

    examples = [(add_context(text), label) for text, label in notices]
    examples += [(text, NONE) for text in prose]
    rng.shuffle(examples)
    return [(text.encode(), label) for text, label in examples]


def _fit(
    spark: SparkSession,
    features: NgramFeatures,
    classes: list[str],
    examples: list[tuple[bytes, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the logistic regression and return its (feature, class) weight matrix and intercepts."""
    paragraph_ids, feature_ids = features.find([text for text, _ in examples])
    active_features = np.split(
        feature_ids, np.searchsorted(paragraph_ids, np.arange(1, len(examples)))
    )
    rows = [
        (
            SparseVector(len(features.hashes), indices, np.ones(len(indices))),
            classes.index(label),
        )
        for indices, (_, label) in zip(active_features, examples)
    ]
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=50
    )
    model = regression.fit(
        spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    )
    return model.coefficientMatrix.toArray().T.copy(), model.interceptVector.toArray()
