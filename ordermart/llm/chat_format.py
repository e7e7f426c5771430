"""Chat conversations written as training text with a loss mask, by Spark expressions only.

The turns of a conversation are collected as structs and sorted; array functions
merge adjacent turns of one role into one marked turn; the text is then
concatenated from the merged turns:

    <|turn:user|>first text<|next|>second text<|end|><|turn:assistant|>answer<|end|>

Control strings inside texts and roles are escaped with a backslash, which
read_turns undoes. The loss mask covers the texts of the assistant: each text
is one span, so neither markers nor the <|next|> between merged texts are in it.

Defined results: a null text counts as empty, a null role as an empty role; turns
without a number come first; turns of equal number are ordered by role, then text;
repeated rows stay; conversations without an id form one conversation. Only the
named columns are read, so other columns cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.lists import BLOCK, block_starts, let, long_sums

#: Strings that steer common chat templates, this one's marker start first.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
NEXT, END = "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """The text with every backslash doubled and every control string broken by a backslash."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROLS:
        out = F.replace(out, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return out


def escape_role(role: Column) -> Column:
    return F.regexp_replace(role, r"([\\<>|\[])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def merged_turns(turns: Column) -> Column:
    """Sorted turns as array<struct<role, texts>>, adjacent turns of one role merged.

    The places where the role changes cut the turns into runs, and each run becomes one merged turn.
    """

    def merge(turns: Column) -> Column:
        role = lambda at: F.get(turns, at)["role"]
        places = F.transform(turns, lambda turn, i: F.when((i == 0) | (turn["role"] != role(i - 1)), i))

        def run(starts: Column) -> Column:
            texts = lambda start, i: F.slice(turns, start + 1, F.coalesce(F.get(starts, i + 1), F.size(turns)) - start)
            return F.transform(starts, lambda start, i: F.struct(role(start).alias("role"), F.transform(texts(start, i), lambda turn: turn["text"]).alias("texts")))

        return let(F.array_compact(places), run)

    return let(turns, merge)


def pieces_of(turn: Column) -> Column:
    """A merged turn as array<struct<piece, loss>>: markers and escaped texts in order."""
    piece = lambda text, loss: F.struct(text.alias("piece"), loss.alias("loss"))
    body = F.flatten(F.transform(turn["texts"], lambda text, i: F.array(
        piece(F.when(i == 0, F.concat(F.lit("<|turn:"), escape_role(turn["role"]), F.lit("|>"))).otherwise(F.lit(NEXT)), F.lit(False)),
        piece(escape(text), turn["role"] == "assistant"),
    )))
    return F.array_append(body, piece(F.lit(END), F.lit(False)))


def loss_spans(pieces: Column) -> Column:
    """Code point spans (start, end exclusive) of the pieces under the loss mask."""
    ends = long_sums(F.transform(pieces, lambda piece: F.length(piece["piece"])))
    spans = F.zip_with(pieces, ends, lambda piece, end: F.when(piece["loss"], F.struct((end - F.length(piece["piece"])).alias("start"), end.alias("end"))))
    return F.array_compact(spans)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted (text), loss_spans (array of code point spans).

    turns has conv_id, turn, role and text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = grouped.select("conv_id", F.flatten(F.transform(merged_turns(F.col("turns")), pieces_of)).alias("pieces"))
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"),
        loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns back from formatted text, unescaped and unmerged: array<struct<role, text>>."""
    def read(marked: Column) -> Column:
        head = F.substring_index(marked, "|>", 1)
        role = unescape(F.substr(head, F.lit(len("<|turn:") + 1)))
        texts = F.split(F.substr(marked, F.length(head) + 3), r"<\|next\|>", -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    marked = F.split(formatted, r"<\|end\|>", -1)
    return F.flatten(F.transform(F.slice(marked, 1, F.size(marked) - 1), read))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped.

    A place in a text is found by counting from its beginning, so the text around each block of
    spans is taken out first.
    """

    def read(block: Column) -> Column:
        begin = F.get(block, 0)["start"]
        around = F.substr(formatted, (begin + 1).cast("int"), (F.element_at(block, -1)["end"] - begin).cast("int"))
        part = lambda text, span: unescape(F.substr(text, (span["start"] - begin + 1).cast("int"), (span["end"] - span["start"]).cast("int")))
        return let(around, lambda text: F.array_join(F.transform(block, lambda span: part(text, span)), ""))

    def cut(spans: Column) -> Column:
        return F.array_join(F.transform(block_starts(spans), lambda start: let(F.slice(spans, start, BLOCK), read)), "")

    return let(spans, cut)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for each turn),
    loss_chars and loss_sha256 (the text under the loss mask), formatted_chars.
    """
    done = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
