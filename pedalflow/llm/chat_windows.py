"""Conversations as training texts of bounded length, with a loss mask.

Prefix sums of the turns' tokens place every turn on one line per
conversation, and steps of fixed length on that line cut it into spans of
whole turns.  A window holds one span, after the system turn and a limited
repeat of the turns before the span.  The loss covers the assistant's texts of
the span only, so each counts once over all windows.

A turn's place on the line tells by itself which windows show it, so the
turns' texts are shuffled twice only: for the prefix sums, which run over
blocks of turns, and to join the windows.  No step gathers a conversation, so
one of any length is spread over many tasks.

Template of a turn: ``<|role|>``, line break, text, ``<|/|>``, line break; a
turn that goes on from the window before starts with ``<+role|>``.  In roles
and texts a backslash goes after every ``<``, ``[`` and ``|``, which breaks up
the control strings of this and other templates; taking one away again after
each gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024
HISTORY_TOKENS = 256
TURNS_PER_BLOCK = 1000
# A token is a word, or 16 characters of a longer one, or another character, with the white space before it.
TOKEN = r"\s{0,15}(?:[\p{L}\p{M}\p{N}_]{1,16}|[^\p{L}\p{M}\p{N}_])"
# Tokens counted for the role and the control strings of a turn.
FRAME_TOKENS = 4
TURN = r"(?s)<([|+])(.*?)\|>\n(.*?)<\|/\|>\n"
OPEN, RESUME, BREAK, CLOSE = "<|", "<+", "|>\n", "<|/|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[|])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[|])\\", "$1")


def on_one_line(turns: DataFrame, part_tokens: int) -> DataFrame:
    """Give each turn its place in the conversation, the tokens before it
    (``start``) and those of the whole conversation (``total``).

    A turn of more than ``part_tokens`` has several ``parts``.  Sums run within
    each block of turns, then over one row per block.  The conversation's id is
    wrapped in a struct, so that null ids are equal in joins as well."""
    rows = turns.select(
        F.struct("conv_id").alias("conv"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-(2**62))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns({"block": F.floor(F.col("turn") / TURNS_PER_BLOCK), "tokens": F.regexp_count("text", F.lit(TOKEN)).cast("bigint")})
    rows = rows.withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("tokens") / (part_tokens - FRAME_TOKENS))))
    rows = rows.withColumn("tokens", F.col("tokens") + FRAME_TOKENS * F.col("parts"))
    earlier = Window.partitionBy("conv", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    own = rows.withColumns({"start": F.coalesce(F.sum("tokens").over(earlier), F.lit(0)), "place": F.count("*").over(earlier)})

    blocks = rows.groupBy("conv", "block").agg(F.sum("tokens").alias("held"), F.count("*").alias("n"))
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "conv",
        "block",
        F.coalesce(F.sum("held").over(before), F.lit(0)).alias("held_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.sum("held").over(Window.partitionBy("conv")).alias("total"),
    )
    placed = own.join(blocks, ["conv", "block"])
    return placed.withColumns({"start": F.col("start") + F.col("held_before"), "place": F.col("place") + F.col("n_before")}).select(
        "conv", "place", "role", "text", "parts", "start", "total"
    )


def format_windows(turns: DataFrame, budget: int = BUDGET, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window of the conversations in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``; other columns are ignored).

    ``window`` numbers a conversation's windows from 0.  ``formatted`` is the
    text, ``loss`` the spans under the loss mask as (start, length) in its
    code points, and ``repeated`` how many turns at the start are repeats.

    No window has more tokens than the budget, the system turn included, which
    is a first turn with role ``system``.  A turn longer than a sixth of the
    budget without history may be cut where its window is full, and of a longer
    system turn the later windows repeat the first part.  Null roles and texts
    are empty ones, a null turn comes first, null conversation ids are one
    conversation, and rows that repeat a turn all stay, ordered by role and text.
    """
    part = (budget - history_tokens) // 6
    step = budget - history_tokens - 2 * part  # a part may begin just before its end, and the system turn is another
    if part <= FRAME_TOKENS:
        raise ValueError(f"a budget of {budget} tokens leaves no room beside {history_tokens} tokens of history")

    def window_of(at: Column) -> Column:
        return F.floor(at / step)

    def near_end(at: Column) -> Column:
        """Whether less than the history lies between here and the next span."""
        return at >= (window_of(at) + 1) * step - (history_tokens - part)

    long_text = F.regexp_extract_all("text", F.lit(f"(?:{TOKEN}){{1,{part - FRAME_TOKENS}}}"), F.lit(0))
    texts = F.when(F.col("parts") > 1, long_text).otherwise(F.array("text"))
    rows = on_one_line(turns, part).select("conv", "place", "role", "parts", "start", "total", F.posexplode(texts).alias("part", "text"))
    rows = rows.withColumn("at", F.col("start") + F.col("part") * part)

    at, own = F.col("at"), window_of(F.col("at"))
    system = (F.col("place") == 0) & (F.col("role") == "system")
    first = (F.col("part") == 0) | (window_of(at - part) != own)
    last = (F.col("part") == F.col("parts") - 1) | (window_of(at + part) != own)

    def shown(window: Column, again: bool, opens: Column, closes: Column) -> Column:
        return F.struct(window.cast("bigint").alias("window"), F.lit(again).alias("again"), opens.alias("opens"), closes.alias("closes"))

    none = F.array().cast("array<struct<window:bigint,again:boolean,opens:boolean,closes:boolean>>")
    history = F.when(near_end(at) & ~system, F.array(shown(own + 1, True, first | ~near_end(at - part), last))).otherwise(none)
    later = F.sequence(F.lit(1).cast("bigint"), window_of(F.col("total")))
    systems = F.when(
        system & (F.col("part") == 0) & (F.col("total") >= step), F.transform(later, lambda w: shown(w, True, F.lit(True), F.lit(True)))
    ).otherwise(none)
    rows = rows.select("conv", "place", "part", "role", "text", F.inline(F.concat(F.array(shown(own, False, first, last)), history, systems)))

    opening = F.concat(F.when(F.col("part") == 0, OPEN).otherwise(RESUME), escape(F.col("role")), F.lit(BREAK))
    rows = rows.withColumns({"head": F.when(F.col("opens"), opening).otherwise(""), "body": escape(F.col("text")), "tail": F.when(F.col("closes"), CLOSE).otherwise("")})
    size = F.char_length("head") + F.char_length("body") + F.char_length("tail")
    so_far = Window.partitionBy("conv", "window").orderBy("place", "part").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("from", F.coalesce(F.sum(size).over(so_far), F.lit(0)) + F.char_length("head"))
    learned = ~F.col("again") & (F.col("role") == "assistant")
    span = F.when(learned, F.struct(F.col("from").alias("start"), F.char_length("body").cast("bigint").alias("length")))
    piece = F.struct("place", "part", F.concat("head", "body", "tail").alias("text"))
    windows = rows.groupBy("conv", "window").agg(
        F.array_join(F.array_sort(F.collect_list(piece))["text"], "").alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss"),
        F.count_if(F.col("again") & F.col("opens")).cast("int").alias("repeated"),
        F.bool_and("again").alias("empty"),
    )
    # Past a conversation's last span there is nothing but repeats.
    return windows.filter(~F.col("empty")).select("conv.conv_id", "window", "formatted", "loss", "repeated")


def read_windows(windows: DataFrame) -> DataFrame:
    """Add what the formatted texts say: ``turns``, those that are not repeats,
    as (role, text, resumed), where ``resumed`` says that the text goes on from
    the window before; and ``learned``, the texts under the loss mask."""
    def part(group: int) -> Column:
        return F.regexp_extract_all("formatted", F.lit(TURN), F.lit(group))

    own = F.arrays_zip(part(1).alias("mark"), part(2).alias("role"), part(3).alias("text"))
    own = F.slice(own, F.col("repeated") + 1, F.greatest(F.size(own) - F.col("repeated"), F.lit(0)))

    def turn(t: Column) -> Column:
        return F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text"), (t["mark"] == "+").alias("resumed"))

    return windows.withColumns(
        {
            "turns": F.transform(own, turn),
            "learned": F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"].cast("int")))),
        }
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the learned texts as they
    are read back from its windows."""
    # A line break ends a turn; it is written before the next one, as a turn may go on in the next window.
    said = F.transform("turns", lambda t: F.concat(F.when(t["resumed"], "").otherwise(F.concat(F.lit("\n"), t["role"], F.lit("\n"))), t["text"]))
    read = read_windows(windows).select(
        "conv_id",
        F.size(F.filter("turns", lambda t: ~t["resumed"])).cast("bigint").alias("n"),
        F.char_length("formatted").cast("bigint").alias("chars"),
        F.struct("window", F.array_join(said, "").alias("said"), F.array_join("learned", "").alias("learned")).alias("part"),
    )
    parts = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    joined = parts.withColumns({c: F.array_join(f"parts.{c}", "") for c in ("said", "learned")})
    said = F.concat(F.expr("substring(said, 2)"), F.lit("\n"))
    return joined.select(
        "conv_id",
        "n_turns",
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
