"""Fill-in-the-middle (FIM) transformation of training documents (Bavarian et al., 2022).

Each text is split into prefix, middle and suffix, then reordered with the middle last. All random
choices are derived from a hash of the document ID, so reruns and task retries are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import as_column, fill_null, text
from hireloom.llm.corpus import sanitize_utf8, unique_column_name
from hireloom.llm.text_index import UNITS, TextIndex
from hireloom.session import prepare_session

# Example formats: untransformed text, prefix-suffix-middle, and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class FillInMiddleConfig:
    """Configuration for generating FIM examples.

    Attributes:
        unit: Split granularity: `line`, `word` or `character`.
        percent: Percentage of documents to transform.
        spm_percent: Percentage of transformed documents that use the SPM format.
        seed: Hash seed. Change it to generate different examples, e.g. for a second epoch.
        sentinels: Tokens inserted before the prefix, suffix and middle, respectively.
    """

    unit: str = "line"
    percent: int = 50
    spm_percent: int = 50
    seed: int = 0
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(f"The unit must be one of: {', '.join(UNITS)}")
        nested = any(left in right for left, right in permutations(self.sentinels, 2))
        overlapping = any(
            right.startswith(left[start:])
            for left, right in product(self.sentinels, repeat=2)
            for start in range(1, len(left))
        )
        if nested or overlapping:
            raise ValueError(
                "Sentinels must not overlap, or a text couldn't be restored"
            )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Add `n_units`, `form`, `prefix_chars`, `middle_chars` and `output` (the FIM example).

        Texts are split without chunking, regardless of length. Texts that are null, empty or
        contain a sentinel stay plain, with null lengths. Invalid UTF-8 bytes are replaced with
        U+FFFD, and a null ID is hashed as an empty string. No shuffle is required: all rows are
        preserved, duplicate rows produce the same example, and empty input yields empty output.
        Existing columns with the same names as the new ones are overwritten.
        """
        prepare_session(documents.sparkSession)
        temp_cols = [
            unique_column_name(documents, name)
            for name in ("whole", "draws", "cuts", "shape")
        ]
        full_text, digest, splits, form = map(F.col, temp_cols)
        temp_exprs = (
            sanitize_utf8("text"),
            F.sha2(
                text(f"{self.seed}:", fill_null(F.col("doc_id").cast("string"), "")),
                256,
            ),
            self._cuts(
                full_text, _digest_to_uint32(digest, 0), _digest_to_uint32(digest, 1)
            ),
            self._form(
                full_text, _digest_to_uint32(digest, 2), _digest_to_uint32(digest, 3)
            ),
        )
        for name, expr in zip(temp_cols, temp_exprs, strict=True):
            documents = documents.withColumn(name, expr)

        middle_start = splits["first"]
        middle_end = splits["second"]
        parts = (
            F.left(full_text, middle_start),
            F.substr(full_text, middle_end + 1),
            F.substr(full_text, middle_start + 1, middle_end - middle_start),
        )
        prefix, suffix, middle = map(text, self.sentinels, parts)
        output = F.when(form == PSM, F.concat(prefix, suffix, middle)).when(
            form == SPM, F.concat(suffix, prefix, middle)
        )
        output_cols = {
            "n_units": splits["units"].cast("bigint"),
            "form": form,
            "prefix_chars": F.when(form != PLAIN, middle_start).cast("bigint"),
            "middle_chars": F.when(form != PLAIN, middle_end - middle_start).cast(
                "bigint"
            ),
            "output": output.otherwise(full_text),
        }
        return documents.withColumns(output_cols).drop(*temp_cols)

    def restore(
        self, output: Column | str = "output", form: Column | str = "form"
    ) -> Column:
        """Reconstruct the original text from an example and its format."""
        output, form = as_column(output), as_column(form)
        prefix_token, suffix_token, middle_token = self.sentinels

        def between(start_token: str, end_token: str) -> Column:
            return F.substring_index(
                F.substring_index(output, end_token, 1), start_token, -1
            )

        middle = F.substring_index(output, middle_token, -1)
        psm = (
            between(prefix_token, suffix_token),
            middle,
            between(suffix_token, middle_token),
        )
        spm = (
            between(prefix_token, middle_token),
            middle,
            between(suffix_token, prefix_token),
        )
        restored = F.when(form == PSM, F.concat(*psm)).when(form == SPM, F.concat(*spm))
        return restored.otherwise(output)

    def _form(self, full_text: Column, fim_hash: Column, spm_hash: Column) -> Column:
        is_plain = (full_text == "") | (fim_hash % 100 >= self.percent)
        for sentinel in self.sentinels:
            is_plain |= full_text.contains(sentinel)
        return (
            F.when(is_plain, PLAIN)
            .when(spm_hash % 100 < self.spm_percent, SPM)
            .otherwise(PSM)
        )

    def _cuts(self, full_text: Column, *hashes: Column) -> Column:
        """Return the `units` count and the `first` and `second` split offsets in code points."""
        unit = self.unit

        def compute_splits(
            texts: pa.Array, hash_a: pa.Array, hash_b: pa.Array
        ) -> pa.Array:
            index = TextIndex(texts, unit)
            unit_offsets = np.sort(
                np.stack([hash_a, hash_b]) % (index.unit_counts + 1), axis=0
            )
            fields = [index.unit_counts, *map(index.characters_in, unit_offsets)]
            arrays = [pa.array(field, pa.int32()) for field in fields]
            return pa.StructArray.from_arrays(arrays, ["units", "first", "second"])

        # Mark as nondeterministic so the optimizer doesn't re-evaluate the UDF for each reference.
        split_udf = F.arrow_udf(
            compute_splits, "units int, first int, second int"
        ).asNondeterministic()
        return split_udf(full_text, *hashes)


def _digest_to_uint32(digest: Column, index: int) -> Column:
    """Parse the `index`-th group of eight hex digits in a digest as an unsigned integer."""
    return F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("bigint")
