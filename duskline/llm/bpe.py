"""BPE encoding and decoding with a lexicon: frequent words are looked up, and all others go through exact BPE merging.

Supports tokenizers that use an end-of-word suffix and drop whitespace. These encode each word independently, so the ids
match those of the ``tokenizers`` library, whose normaliser and pre-tokenizer are used for out-of-lexicon words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length
from tokenizers import Tokenizer

from duskline.arrays import to_batch
from duskline.llm import ragged
from duskline.llm.batches import map_texts, cache_per_worker, iter_text_slices
from duskline.llm.merges import MergeTable
from duskline.llm.transducer import Transducer, compile_transducer
from duskline.llm.words import split_words
from duskline.session import checkpoint, new_folder_path
from duskline.sources.folders import resolve_executor_path, qualify_path

LEXICON_WORDS = 150_000
LEXICON_WORD_BYTES = 32

# No two of these code points combine under Unicode normalisation.
LATIN_CODES = range(0x21, 0x250)
TRAILING_MARKS = '!"#$%&()*,-.:;?'


class Vocabulary:
    """Vocabulary and merge rules of a tokenizer file, which must cover every byte so that no unknown token is needed."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        suffix = model["end_of_word_suffix"]
        vocab = model["vocab"]
        if (
            not suffix
            or model["continuing_subword_prefix"]
            or [p for p, _ in self._split(" a\né ")] != ["a", "Ã©"]
        ):
            raise ValueError(
                "The tokenizer must work on bytes, mark word ends and drop white space."
            )

        self._between_special = re.compile(
            f"({'|'.join(map(re.escape, self._special)) or '(?!)'})"
        ).split
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        alphabet = [token for token in vocab if len(token) == 1]
        # Map each special token to a placeholder character outside the byte alphabet.
        self._special_letters = {
            token: chr(ord(max(alphabet)) + 1 + i)
            for i, token in enumerate(self._special)
        }
        symbols = {char: (vocab[char], vocab[char + suffix]) for char in alphabet}
        symbols |= {
            char: (self._special[token],) * 2
            for token, char in self._special_letters.items()
        }
        self._symbols = np.zeros((ord(max(symbols)) + 1, 2), np.int64)
        self._symbols[list(map(ord, symbols))] = list(symbols.values())
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        # Fast path: most words are Latin letters plus optional punctuation, so call the library per character, not per word.
        self._spellings = {
            code: piece
            for code in LATIN_CODES
            for piece in self._pieces(chr(code))
            if self._pieces(f"a{chr(code) * 2}a") == [f"a{piece * 2}a"]
        }
        punctuation = "".join(
            mark
            for mark in TRAILING_MARKS
            if self._pieces(f"a{mark * 2}.") == ["a", f"{mark * 2}."]
        )
        plain_letters = re.escape("".join(map(chr, self._spellings)))
        self._plain_word = re.compile(
            f"([{plain_letters}]++)([{re.escape(punctuation) or ' '}]*+)"
        ).fullmatch

    def merge(self, words: Sequence[str]) -> pa.ListArray:
        """Apply the BPE merge rules and return the token ids of each word. Words must not contain spaces."""
        pieces, word_ends = [], [0]
        for word in words:
            if plain_match := self._plain_word(word):
                pieces += filter(
                    None, (plain_match[1].translate(self._spellings), plain_match[2])
                )
            else:
                pieces += self._pieces(word)
            word_ends.append(len(pieces))
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        offsets = ragged.counts_to_offsets(np.fromiter(map(len, pieces), np.int64))
        is_last = np.zeros(len(code_points), np.int64)
        is_last[offsets[1:] - 1] = 1
        ids, offsets = self._merges.apply(self._symbols[code_points, is_last], offsets)
        return ragged.to_lists(ids.astype(np.int32), offsets[word_ends])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id list to space-separated tokens, including special tokens. Out-of-range ids are skipped."""
        if not (in_range := ids < len(self._tokens)).all():
            ids = ids[in_range]
            offsets = ragged.counts_to_offsets(in_range)[offsets]
        return pc.binary_join(ragged.to_lists(self._tokens.take(ids), offsets), " ")

    def _pieces(self, word: str) -> list[str]:
        """Pre-tokenize a word into independently merged pieces, with one character per byte."""
        pieces = []
        for part in self._between_special(word):
            if part in self._special:
                pieces.append(self._special_letters[part])
            else:
                pieces += [piece for piece, _ in self._split(self._normalise(part))]
        return pieces


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer definition and the URI of the transducer file that maps frequent words to token ids."""

    definition: str
    uri: str


def build_lexicon(
    documents: DataFrame, tokenizer_path: str, max_words: int = LEXICON_WORDS
) -> Lexicon:
    """Count the words in all documents and compile up to ``max_words`` of the most frequent into the shared folder.

    The lexicon is only an optimisation: the token ids of a text do not depend on which words it contains.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    vocabulary = Vocabulary(definition)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_text_slices(batches):
            yield to_batch(*split_words(texts).spelled().value_counts().flatten())

    partial_counts = documents.select("text").mapInArrow(
        count_words, "word binary, n bigint"
    )
    counts = (
        partial_counts.filter(length("word") <= LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    top_words = _collect_top_words(checkpoint(counts.filter("n > 1")), max_words)
    ids = vocabulary.merge(
        [word[:-1].decode(errors="replace") for word in top_words]
    ).to_pylist()

    uri = qualify_path(spark, f"{new_folder_path(spark, 'lexicon')}.arrow")
    file_system, path = resolve_executor_path(uri)
    with file_system.open_output_stream(path) as file:
        file.write(
            compile_transducer(dict(zip(top_words, map(tuple, ids), strict=True)))
        )
    return Lexicon(definition, uri)


def encode(
    documents: DataFrame,
    lexicon: Lexicon,
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row, returning its ``keep`` columns, ``n_tokens``, and ``token_ids`` packed as little-endian uint32.

    ``with_decoded`` adds the output of ``decode`` in the same pass. No special tokens are added, and nothing is truncated
    or padded. A null, empty or blank text has no tokens. Rows are independent, so null ids and duplicates are preserved.
    """
    load_lexicon = distribute_lexicon(documents.sparkSession, lexicon)

    def encode_batch(texts: pa.Array) -> list[np.ndarray | pa.Array]:
        vocabulary, transducer = load_lexicon()
        ids, offsets = encode_texts(texts, vocabulary, transducer)
        encoded = [np.diff(offsets), ragged.to_binary(ids, offsets)]
        return [*encoded, vocabulary.decode(ids, offsets)] if with_decoded else encoded

    return map_texts(
        documents,
        encode_batch,
        "n_tokens bigint, token_ids binary" + ", decoded string" * with_decoded,
        keep,
    )


def decode(encoded: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``decoded``: the tokens of the packed ``token_ids``, joined by spaces. Null ids decode to an empty string."""
    load_vocabulary = cache_per_worker(
        encoded.sparkSession, partial(Vocabulary, lexicon.definition)
    )

    def decode_batch(packed: pa.Array) -> pa.Array:
        data, offsets = ragged.from_binary(packed.fill_null(b""))
        return load_vocabulary().decode(data.view("<u4"), offsets // 4)

    return encoded.withColumn("decoded", arrow_udf(decode_batch, "string")("token_ids"))


def distribute_lexicon(
    spark: SparkSession, lexicon: Lexicon
) -> Callable[[], tuple[Vocabulary, Transducer]]:
    """Distribute the lexicon file to all executors and return a loader for tasks to call, cached per worker."""
    spark.sparkContext.addFile(lexicon.uri)
    file_name = lexicon.uri.rpartition("/")[2]
    return cache_per_worker(
        spark,
        lambda: (Vocabulary(lexicon.definition), Transducer(SparkFiles.get(file_name))),
    )


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, transducer: Transducer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of all texts as a flat array, along with each text's offset into it."""
    words = split_words(texts)
    distinct = words.spelled().dictionary_encode()
    in_lexicon, lexicon_ids = transducer.translate(distinct.dictionary)
    missing_words = [
        word[:-1].decode(errors="replace")
        for word in distinct.dictionary.filter(~in_lexicon).to_pylist()
    ]
    indices = (
        np.where(
            in_lexicon, np.cumsum(in_lexicon), len(lexicon_ids) + np.cumsum(~in_lexicon)
        )
        - 1
    )
    ids_by_word = pa.concat_arrays([lexicon_ids, vocabulary.merge(missing_words)]).take(
        indices[distinct.indices.to_numpy()]
    )
    ids, offsets = ragged.from_lists(ids_by_word)
    return ids, offsets[words.bounds]


def _collect_top_words(counts: DataFrame, max_words: int) -> list[bytes]:
    """Collect the words above the lowest count threshold that selects at most ``max_words``.

    A sort with a limit would pull that many rows from every partition into one task. The histogram used instead is
    small, since a corpus of n words has fewer than sqrt(2n) distinct counts.
    """
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    threshold = (
        histogram["n"]
        .to_numpy()[histogram["count"].to_numpy().cumsum() > max_words]
        .max(initial=0)
    )
    return counts.filter(col("n") > int(threshold)).toArrow()["word"].to_pylist()
