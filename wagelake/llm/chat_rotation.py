"""Turns one dialogue into training texts from the view of each participant.

For every speaker the dialogue is rendered once with that speaker as the
assistant and all others as named users.  The mask covers what the assistant
says, so that a model learns to speak for that participant only.

Dialogues are rendered whole.  For models that read a bounded context, they
can be cut into parts of a range of turns; each part then begins with the
system turns of the whole dialogue.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.llm.packing import sized

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
MASK = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def render(turns: list[dict], perspective: str) -> tuple[str, list[dict]]:
    """The text of a dialogue from one speaker's view, and where that speaker's words stand in it."""
    parts, mask, at = [], [], 0
    for turn in turns:
        speaker, own = turn["speaker"], turn["speaker"] == perspective
        role = speaker if speaker == SYSTEM else "assistant" if own else f"user name={speaker}"
        head, body = f"{START}{role}\n", f"{turn['text']}{END}"
        if own:
            mask.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, "\n"]
        at += len(head) + len(body) + 1
    return "".join(parts), mask


def rotate_dialogues(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                     text_col: str = "text", turns_per_part: int | None = None) -> DataFrame:
    """conv_id, perspective, part, n_turns, text and mask (start and end of learnt characters, end exclusive).

    There is a row for each dialogue and speaker, with part 0, or one for
    each part where turns_per_part is given.  System turns stand in every view and
    are never learnt; a dialogue with nothing else has no view.  A null speaker is
    `unknown`, a null text is empty.  Turns of one number are ordered by
    speaker and text, and repeated rows stay.  Turns without a number come
    last; they make up a part of their own (null).  Null conversation ids make up one
    dialogue.
    """
    part = F.lit(0).cast("bigint") if turns_per_part is None else F.floor(F.col("turn") / turns_per_part)
    said = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("speaker"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    said = said.withColumn("part", part).withColumn("said", F.struct(F.isnull("turn").alias("last"), "turn", "speaker", "text", "part"))

    def in_order(column: str) -> Column:
        return F.array_sort(F.collect_list(column))

    parts = said.groupBy("conv_id", "part").agg(in_order("said").alias("turns"))
    if turns_per_part is not None:
        system = said.where(F.col("speaker") == SYSTEM).groupBy(F.col("conv_id").alias("_conv")).agg(in_order("said").alias("system"))
        elsewhere = F.filter(F.coalesce("system", F.slice("turns", 1, 0)), lambda s: ~s.part.eqNullSafe(F.col("part")))
        parts = (parts.join(sized(system), F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
                 .select("conv_id", "part", F.concat(elsewhere, "turns").alias("turns")))
    speakers = said.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective")).distinct()
    views = parts.join(sized(speakers), F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "perspective", "part", F.transform("turns", lambda t: F.struct(t.speaker.alias("speaker"), t.text.alias("text"))).alias("turns"))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                few = batch.slice(i, 64)
                turns = few.column(3).to_pylist()
                texts, masks = zip(*map(render, turns, few.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([*few.columns[:3], pa.array(map(len, turns), pa.int32()), pa.array(texts, pa.string()), pa.array(masks, MASK)],
                                                 ["conv_id", "perspective", "part", "n_turns", "text", "mask"])

    return views.mapInArrow(rendered, f"conv_id {dict(turns.dtypes)[conv_col]}, perspective string, part bigint, n_turns int, text string, "
                                      "mask array<struct<start:int,end:int>>")
