"""Small synthetic text corpora and the edge-case rows that every operator must handle."""

import random
import re
from itertools import accumulate

from pyspark.sql.functions import lit

from tests.helpers import make_df

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row count score label kept rule n_words held_out component_id bucket tile spans start size data hits "
    "features words findings token_ids host path verdict number key a.b `odd`"
).split()

_SYLLABLES = "ka ri mo ten sul ba or ne vi do ña ür é lo pas im".split()


class TextGenerator:
    """Random text generator with a Zipf-like word frequency distribution."""

    def __init__(self, seed, vocabulary=3000):
        self.random = random.Random(seed)
        self._words = [
            "".join(self.random.choices(_SYLLABLES, k=self.random.randint(1, 4)))
            for _ in range(vocabulary)
        ]
        self._weights = list(accumulate(1 / (rank + 3) for rank in range(vocabulary)))

    def words(self, n_words):
        return self.random.choices(self._words, cum_weights=self._weights, k=n_words)

    def sentence(self, n_words=None):
        return (
            " ".join(self.words(n_words or self.random.randint(4, 14))).capitalize()
            + "."
        )

    def text(self, n_sentences):
        return "".join(
            self.sentence() + self.random.choice("   \n") for _ in range(n_sentences)
        ).strip()

    def edited(self, words, n_edits):
        """Return a copy of ``words`` with ``n_edits`` random insertions, substitutions or deletions."""
        words = list(words)
        for _ in range(n_edits):
            pos, (n_deleted, n_inserted) = self.random.randrange(
                len(words)
            ), self.random.choice([(0, 1), (1, 1), (1, 0)])
            words[pos : pos + n_deleted] = self.words(n_inserted)
        return words


def make_edge_case_rows(long_text_sentences=3000):
    """Build rows covering null, empty and very long texts, duplicates, conflicting texts for one id, and null ids."""
    generator = TextGenerator("odd")
    duplicate_text = generator.text(12)
    null_id_text = generator.text(12)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-4, "x"),
        (-5, "A\x00b\xa0c\u2003İΣ 🔋\x1cd\x85e"),
        (-6, generator.text(long_text_sentences)),
        (-7, duplicate_text),
        (-7, duplicate_text),
        (-8, "first " + generator.text(3)),
        (-8, "last " + generator.text(3)),
        (2**63 - 1, "y" * 5000),
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows, adding columns with conflicting names."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def get_texts_by_id(rows):
    """Map each non-null id to one text, resolving duplicates as the document comparison operators do."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def get_null_id_texts(rows):
    return [text or "" for doc_id, text in rows if doc_id is None]


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
