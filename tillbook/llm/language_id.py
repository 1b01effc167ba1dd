"""Word-level language identification that supports code-switching within a text.

A linear-chain conditional random field labels words using affix, character n-gram and lexicon features,
plus learned transitions between languages. A word consists of the letters in a whitespace-delimited token.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tillbook.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
    hash_uint64,
    unpack_binary,
)
from tillbook.llm.chain_crf import ChainCrf, Chains, shuffle_segments
from tillbook.llm.sampling import sample_balanced, sample_labelled_excerpts
from tillbook.llm.tasks import prepare_python_tasks
from tillbook.operators.frames import project

UNDETERMINED = "und"

FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4

_EXCERPTS_PER_STEP = 100
_EPOCHS = 2
_MIN_STEPS = 60
_MEAN_WORDS_BETWEEN_SWITCHES = 16
_PREFIX_SALT, _SUFFIX_SALT = 0x5555, 0xAAAA


class _TokenizedBatch(NamedTuple):
    """A batch's dictionary-encoded words. Each distinct word is an item with its lower-case ``letters`` stored once."""

    words: pa.Array
    offsets: np.ndarray
    items: np.ndarray
    letters: np.ndarray
    letter_offsets: np.ndarray

    def item_hashes(self) -> np.ndarray:
        indexed_letters = (
            get_segment_positions(self.letter_offsets).view(np.uint64) << 32
            | self.letters
        )
        return np.add.reduceat(hash_uint64(indexed_letters), self.letter_offsets[:-1])

    def chains(self, lexicon: np.ndarray) -> Chains:
        """Build one chain per text. N-grams and affixes use feature hashing; each lexicon word has its own feature."""
        letter_item_ids = get_segment_ids(self.letter_offsets)
        positions = get_segment_positions(self.letter_offsets)
        features = []
        ngram_hashes = np.zeros_like(self.letters)
        for length in range(1, MAX_AFFIX_LENGTH + 1):
            ngram_hashes = hash_uint64(
                np.roll(ngram_hashes, 1) * HASH_MULTIPLIER + self.letters
            )
            feature_ids = (ngram_hashes >> 64 - FEATURE_BITS).view(np.int64)
            if length <= MAX_NGRAM_LENGTH:
                is_within_word = positions >= length - 1
                features.append(
                    (letter_item_ids[is_within_word], feature_ids[is_within_word])
                )
            item_ids = np.flatnonzero(np.diff(self.letter_offsets) >= length)
            features.append(
                (
                    item_ids,
                    feature_ids[self.letter_offsets[item_ids] + length - 1]
                    ^ _PREFIX_SALT,
                )
            )
            features.append(
                (
                    item_ids,
                    feature_ids[self.letter_offsets[item_ids + 1] - 1] ^ _SUFFIX_SALT,
                )
            )
        lexicon_indices = (
            pc.index_in(pa.array(self.item_hashes()), pa.array(lexicon))
            .fill_null(-1)
            .to_numpy()
        )
        known_item_ids = np.flatnonzero(lexicon_indices >= 0)
        features.append(
            (known_item_ids, (1 << FEATURE_BITS) + lexicon_indices[known_item_ids])
        )
        return Chains(self.offsets, self.items, len(self.letter_offsets) - 1, features)


def _tokenize_batch(texts: pa.Array) -> _TokenizedBatch:
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten().dictionary_encode()
    vocabulary = pc.utf8_lower(tokens.dictionary)
    indices = tokens.indices.to_numpy()
    code_points = np.frombuffer(
        unpack_binary(vocabulary, np.uint8)[0].tobytes().decode().encode("utf-32-le"),
        "<u4",
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    lengths = np.diff(
        lengths_to_offsets(is_letter)[
            lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy())
        ]
    )
    is_word = (lengths > 0)[indices]
    return _TokenizedBatch(
        words=tokens.filter(is_word),
        offsets=lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        items=lengths_to_offsets(lengths > 0)[indices[is_word]],
        letters=code_points[is_letter].astype(np.uint64),
        letter_offsets=lengths_to_offsets(lengths[lengths > 0]),
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. Its size depends on the sample limit and the number of languages, not on the corpus size."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    field: ChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_rows: int = 3000,
        excerpt_characters: int = 400,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang`` from up to ``sample_rows`` documents, using ``excerpt_characters`` of each.

        Rows without a text or language are skipped. If no rows remain, the model predicts ``und`` for every text.
        """
        examples = sample_balanced(
            project(docs, "doc_id", "text", label="lang"), sample_rows, seed
        )
        sample = sample_labelled_excerpts(
            examples, sample_rows, excerpt_characters, seed
        )
        languages = tuple(sorted(set(sample["label"].to_pylist())))
        tokens = _tokenize_batch(sample["text"].combine_chunks())
        word_hashes, word_counts = np.unique(
            tokens.item_hashes()[tokens.items], return_counts=True
        )
        lexicon = word_hashes[word_counts > 1]

        rng, batches = np.random.default_rng(seed), []
        for batch in sample.to_batches(_EXCERPTS_PER_STEP):
            chains = _tokenize_batch(batch["text"]).chains(lexicon)
            labels = np.array(
                [languages.index(label) for label in batch["label"].to_pylist()],
                np.int64,
            )
            order = shuffle_segments(chains.offsets, _MEAN_WORDS_BETWEEN_SWITCHES, rng)
            batches.append(
                (
                    chains._replace(items=chains.items[order]),
                    labels[get_segment_ids(chains.offsets)[order]],
                )
            )
        steps = max(_EPOCHS * len(batches), _MIN_STEPS)
        crf = ChainCrf.fit(
            batches, max(len(languages), 1), (1 << FEATURE_BITS) + len(lexicon), steps
        )
        return cls(languages, lexicon, crf)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the language with the highest expected fraction of letters, and ``score``, that fraction.

        Null texts and texts without letters get ``und`` and 0. Ties are broken alphabetically by language.
        Each prediction depends only on the row's ``text``. Existing output columns are overwritten.
        """
        prepare_python_tasks(docs.sparkSession)
        # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
        predict_udf = arrow_udf(
            self._main_languages, "lang_pred STRING, score DOUBLE"
        ).asNondeterministic()
        scored = docs.withColumn("_language", predict_udf(make_valid_utf8("text")))
        return scored.withColumns(
            {name: col("_language")[name] for name in ("lang_pred", "score")}
        ).drop("_language")

    def label_words(self, docs: DataFrame) -> DataFrame:
        """Add a ``words`` array with the ``word``, ``lang`` and ``probability`` of each token containing a letter."""
        prepare_python_tasks(docs.sparkSession)
        label_udf = arrow_udf(
            self._word_languages,
            "ARRAY<STRUCT<word: STRING, lang: STRING, probability: FLOAT>>",
        )
        return docs.withColumn("words", label_udf(make_valid_utf8("text")))

    def _likeliest(self, probabilities: np.ndarray) -> list[pa.Array]:
        """Return the name and probability of the most likely language for each row."""
        scores = probabilities.max(axis=1) * bool(self.languages)
        names = pa.array([*self.languages, UNDETERMINED])
        return [
            names.take(
                np.where(scores > 0, probabilities.argmax(axis=1), len(self.languages))
            ),
            pa.array(scores),
        ]

    def _main_languages(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenize_batch(texts)
        proportions = self.field.shares(
            tokens.chains(self.lexicon), np.diff(tokens.letter_offsets)[tokens.items]
        )
        return pa.StructArray.from_arrays(
            self._likeliest(proportions), ["lang_pred", "score"]
        )

    def _word_languages(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenize_batch(texts)
        predictions = self._likeliest(self.field.marginals(tokens.chains(self.lexicon)))
        columns = [tokens.words.dictionary_decode(), *predictions]
        labelled_words = pa.StructArray.from_arrays(
            columns, ["word", "lang", "probability"]
        )
        return pa.ListArray.from_arrays(
            pa.array(tokens.offsets, pa.int32()), labelled_words
        )
