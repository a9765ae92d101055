"""Chat formatting: records of many layouts become one prompt format with a loss mask."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that steer this or another common chat format; inside texts they are escaped.
CONTROLS = (START, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
            "<<SYS>>", "<</SYS>>")

_TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """A record layout: its nested fields and the SQL expression of its turns.

    With key, a record is spread over rows and turns is an aggregate over the rows of a key.
    """
    fields: tuple[str, ...]
    turns: str
    key: str | None = None


LAYOUTS = (
    Layout(("conv_id", "turn", "role", "text"),
           "transform(sort_array(collect_list(struct(turn, role, text))), "
           "x -> struct(x.role, x.text))", key="conv_id"),
    Layout(("messages[].role", "messages[].content"),
           "transform(messages, x -> struct(x.role, x.content))"),
    Layout(("conversations[].from", "conversations[].value"),
           "transform(conversations, x -> struct(case x.`from` when 'human' then 'user' "
           "when 'gpt' then 'assistant' else x.`from` end, x.value))"),
    Layout(("prompt", "response"),
           "array(struct('user' as role, prompt as text), "
           "struct('assistant' as role, response as text))"),
    Layout(("instruction", "output"),
           "array(struct('user' as role, instruction as text), "
           "struct('assistant' as role, output as text))"),
    Layout(("instruction", "input", "output"),
           "array(struct('user' as role, concat_ws('\\n\\n', instruction, nullif(input, '')) as text), "
           "struct('assistant' as role, output as text))"),
    Layout(("system", "prompt", "response"),
           "array(struct('system' as role, system as text), struct('user' as role, prompt as text), "
           "struct('assistant' as role, response as text))"),
)


def field_paths(kind: DataType, at: str = "") -> list[str]:
    """Paths of a schema's leaves, such as messages[].role."""
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in
                field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    return [at]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    """Hash of a set of field paths."""
    return sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """conv_id and turns (array of role and text) of records in any known layout.

    The fingerprint of the schema's nested field paths selects the mapping; fields that no
    layout has are ignored. conv_id is the record's column of that name, else null. Rows of a
    layout that spreads records over rows are ordered by turn (null first), then role and
    text; repeated rows are turns of their own. Null roles and texts become empty. An unknown
    layout is an error that names its fields.
    """
    named = {p for layout in layouts for p in layout.fields}
    own = [p for p in field_paths(records.schema) if p in named]
    known = {fingerprint(x.fields): x for x in layouts}
    layout = known.get(fingerprint(own)) \
        or known.get(fingerprint([p for p in own if p != "conv_id"]))
    if layout is None:
        raise ValueError(f"no mapping for records with the fields {field_paths(records.schema)}")
    turns = F.expr(layout.turns).cast(_TURNS)
    if layout.key:
        found = records.groupBy(F.col(layout.key).alias("conv_id")).agg(turns.alias("turns"))
    else:
        conv_id = F.col("conv_id") if "conv_id" in records.columns else F.lit(None).cast("long")
        found = records.select(conv_id.alias("conv_id"), turns.alias("turns"))
    whole = lambda x: F.struct(F.coalesce(x["role"], F.lit("")).alias("role"),
                               F.coalesce(x["text"], F.lit("")).alias("text"))
    return found.select("conv_id", F.coalesce(F.transform("turns", whole),
                                              F.array().cast(_TURNS)).alias("turns"))


def escape(text: Column) -> Column:
    """text without control strings: each is a backslash and a letter, a backslash is \\\\a."""
    text = F.replace(text, F.lit("\\"), F.lit("\\a"))
    for i, control in enumerate(CONTROLS, 1):
        text = F.replace(text, F.lit(control), F.lit("\\" + chr(97 + i)))
    return text


def unescape(text: Column) -> Column:
    """The text that escape was given."""
    for i, control in enumerate(CONTROLS, 1):
        text = F.replace(text, F.lit("\\" + chr(97 + i)), F.lit(control))
    return F.replace(text, F.lit("\\a"), F.lit("\\"))


def format_turns(records: DataFrame) -> DataFrame:
    """conv_id, formatted and loss_mask of canonical turns.

    Each turn reads <|im_start|>role<|im_sep|>text<|im_end|>. loss_mask gives runs of code
    points of formatted, in order: their length, and whether they count towards the training
    loss, which holds for the texts of assistant turns alone.
    """
    safe = F.transform("turns", lambda x: F.struct(
        escape(x["role"]).alias("role"), escape(x["text"]).alias("text"),
        (x["role"] == "assistant").alias("loss")))
    run = lambda length, loss: F.struct(length.cast("int").alias("length"), loss.alias("loss"))
    return records.withColumn("safe", safe).select(
        "conv_id",
        F.array_join(F.transform("safe", lambda x: F.concat(
            F.lit(START), x["role"], F.lit(TEXT), x["text"], F.lit(END))), "").alias("formatted"),
        F.flatten(F.transform("safe", lambda x: F.array(
            run(F.length(x["role"]) + len(START + TEXT), F.lit(False)),
            run(F.length(x["text"]), x["loss"]),
            run(F.lit(len(END)), F.lit(False))))).alias("loss_mask"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """formatted records with turns (role, text), read from formatted, and loss_text: what the
    loss mask leaves of formatted, unescaped, one run after another.
    """
    parts = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 1 << 30)
    fields = F.transform(parts, lambda x: F.split(x, r"<\|im_sep\|>|<\|im_end\|>"))
    turns = F.transform(fields, lambda x: F.struct(unescape(x[0]).alias("role"),
                                                   unescape(x[1]).alias("text")))
    # a turn has three runs; their lengths say where in it the text lies
    run = lambda i, k: F.col("loss_mask")[i * 3 + k]
    before = lambda i, k: sum((run(i, j)["length"] for j in range(k)), F.lit(1))
    under = F.transform(parts, lambda x, i: F.concat(*(
        F.when(run(i, k)["loss"], unescape(F.substr(F.concat(F.lit(START), x), before(i, k), run(i, k)["length"])))
        .otherwise(F.lit("")) for k in range(3))))
    return formatted.withColumn("turns", turns).withColumn("loss_text", F.array_join(under, ""))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe each as read back from its formatted text.

    conversations: conv_id, turn, role, text. Returns conv_id, n_turns, turns_sha256 (of role,
    line feed, text, line feed for each turn), loss_chars and loss_sha256 (of the text under
    the loss mask), formatted_chars and formatted.
    """
    turns = canonical_turns(conversations.select("conv_id", "turn", "role", "text"))
    read = read_turns(format_turns(turns))
    flat = F.array_join(F.transform("turns", lambda x: F.concat(
        x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(flat, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "formatted")
