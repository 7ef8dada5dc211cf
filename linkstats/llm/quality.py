"""Rule-based text quality: a table of thresholds compiled into one Spark projection.

All counts are built-in column expressions over the whole text, so nothing
leaves the JVM and documents are never moved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.corpus import read_table

SPACES = "\t\n\x0b\f\r "
SYMBOLS = "#*$%&|<>"

#: Frequent function words, by language.
STOP_WORDS = {
    "Czech": "a že na se je to ale jako pro jsou byl který",
    "Danish": "og det er til som på med for ikke den der har",
    "Dutch": "de het een en van is dat niet met voor zijn op",
    "English": "the of and to in is that with",
    "Finnish": "ja on ei se että oli ovat mutta kun niin hän myös",
    "French": "le la les des et que dans pour",
    "German": "der die und das von mit den ist",
    "Greek": "και το να του η της με που την για είναι από",
    "Hungarian": "a az és hogy nem egy is volt meg csak ez mint",
    "Indonesian": "yang dan di dengan untuk dari ini itu tidak pada adalah dalam",
    "Italian": "il che di per non una con sono del della anche più",
    "Norwegian": "og det er til som på med for ikke den har ble",
    "Polish": "i w nie na się to że z do jest jak od",
    "Portuguese": "o que de não uma para com os por mais dos como",
    "Romanian": "și de la în nu este cu care pe din pentru mai",
    "Russian": "и в не на что с он как это по но из",
    "Spanish": "el los las de del en por con",
    "Swedish": "och det är att som på med för inte den har av",
    "Turkish": "ve bir bu için da de ile çok olarak daha gibi ne",
    "Ukrainian": "і в не на що з він як це та до але",
    "Vietnamese": "và của là có không được cho trong một các người với",
}
ALL_STOP_WORDS = sorted({word for words in STOP_WORDS.values() for word in words.split()})

#: Letters of the scripts in which these languages are written.
LISTED_LETTERS = r"[\p{IsLatin}\p{IsCyrillic}\p{IsGreek}]"


@dataclass(frozen=True)
class Threshold:
    """``measure``, an expression over the counts below, must lie from ``least`` to ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


THRESHOLDS = (
    Threshold("enough_words", "n_words", least=50),
    Threshold("repeated_words", "n_repeat_words / n_words", most=0.5),
    Threshold("word_length", "word_chars / n_words", least=2, most=20),
    Threshold("symbols", "n_symbols / n_words", most=0.1),
    Threshold("stop_words", "n_stop_words", least=2),
    Threshold("repeated_lines", "n_dup_lines / n_lines", most=0.5),
)
BASE = ("enough_words", "repeated_words")


def repeated_window_words(words: str, size: int = 3) -> Column:
    """How many of an array's words lie in a window of ``size`` words that the array holds twice or more.

    Sorting the windows' hashes together with their places brings equal windows
    side by side. Texts whose windows all differ are told by a set and skip the
    sort.
    """
    hashes = f"transform(sequence(0, size({words}) - {size}), i -> xxhash64({', '.join(f'{words}[i + {k}]' for k in range(size))}))"
    return F.expr(f"if(size({words}) <= {size}, 0L, {_repeated(hashes, size)})")


def _repeated(hashes: str, size: int) -> str:
    placed = "array_sort(transform(h, (x, i) -> struct(x AS x, i AS i)))"
    same = "filter(transform(s, (w, k) -> if(w.x = get(s, k - 1).x OR w.x = get(s, k + 1).x, w.i, -1)), i -> i >= 0)"
    covered = f"aggregate(array_sort(r), named_struct('n', 0L, 'end', 0), (a, i) -> named_struct('n', a.n + {size} - greatest(a.end - i, 0), 'end', i + {size}), a -> a.n)"
    let = lambda name, value, body: f"transform(array({value}), {name} -> {body})[0]"
    return let("h", hashes, f"if(size(array_distinct(h)) = size(h), 0L, {let('s', placed, let('r', same, covered))})")


def text_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and the counts that thresholds may use; a null text has no words, lines or symbols.

    ``n_stop_words`` is null for texts in scripts of which no function words are listed.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, f"[{SPACES}]+"), lambda word: word != "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    split = documents.select("doc_id", body.alias("body"), words.alias("words"), lines.alias("lines"))
    size = lambda column: F.size(column).cast("long")
    # Function words tell nothing about a text in a script of which none are listed.
    listed = F.exists("words", lambda word: word.rlike(LISTED_LETTERS)) | ~F.col("body").rlike(r"\p{L}")
    return split.select(
        "doc_id",
        size("words").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words("words").alias("n_repeat_words"),
        F.when(listed, size(F.array_intersect(F.transform("words", F.lower), F.array(*map(F.lit, ALL_STOP_WORDS))))).alias("n_stop_words"),
    )


def verdict(thresholds: tuple[Threshold, ...]) -> Column:
    """Whether every threshold holds. A measure that cannot be taken, for want of words or lines, passes."""
    passed = F.lit(True)
    for rule in thresholds:
        measure = F.try_divide(*(F.expr(part) for part in rule.measure.split("/"))) if "/" in rule.measure else F.expr(rule.measure)
        for holds in ((measure >= rule.least,) if rule.least is not None else ()) + ((measure <= rule.most,) if rule.most is not None else ()):
            passed &= F.coalesce(holds, F.lit(True))
    return passed


def judge_quality(documents: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Every document's counts, ``base_failed`` (too few or mostly repeated words) and ``kept``, whether all thresholds hold.

    A null or empty text fails for want of words. Further columns are ignored,
    and repeated documents are judged each on its own.
    """
    base = tuple(rule for rule in thresholds if rule.name in BASE)
    return text_counts(documents).withColumns({"base_failed": ~verdict(base), "kept": verdict(thresholds)})


def quality_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judge_quality(read_table(spark, folder, "documents")).select(*names)
