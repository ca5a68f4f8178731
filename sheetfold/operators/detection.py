"""Which marketplace a file came from, and its topic.

Detection is a cascade per file: marker words in the folder name, then in
the file name, then the schema markers found in a small sample of the
file's cells, then (when review is on) an accepted reviewer reply.  Files
left without a verdict are flagged for manual confirmation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.text import WS_CLASS, display_form, key_of_display
from ..sources.tables import Rules


def name_platform(display_text: Column, rules: Rules) -> Column:
    """Platform whose name marker occurs in the text, ignoring case; jd is
    tested first, so a text with both markers is jd.  Null when none."""
    lowered = F.lower(display_text)
    verdict = None
    for platform in reversed(rules.platforms()):
        hit = None
        for marker in rules.markers_of(platform, "name"):
            test = lowered.contains(marker.marker.lower())
            hit = test if hit is None else (hit | test)
        if hit is None:
            continue
        verdict = F.when(hit, F.lit(platform)) if verdict is None else F.when(hit, F.lit(platform)).otherwise(verdict)
    return verdict if verdict is not None else F.lit(None).cast("string")


def _java_quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def folder_topic(display_folder: Column, rules: Rules) -> Column:
    """Topic named in a folder such as ``京东数据-口臭``: whatever follows a
    marker, the word 数据 (据 optional) and an optional separator."""
    ws = "[" + WS_CLASS + "]*"
    found = None
    for platform in rules.platforms():
        markers = rules.markers_of(platform, "name")
        if not markers:
            continue
        alternation = "|".join(_java_quote(m.marker) for m in markers)
        pattern = "(?iuU)(?:" + alternation + ")" + ws + "数据?" + ws + "[-_—－]?" + ws + "(.+)$"
        rest = F.when(display_folder.rlike(pattern), F.regexp_extract(display_folder, pattern, 1))
        found = rest if found is None else F.coalesce(found, rest)
    return F.coalesce(display_form(found), F.lit("")) if found is not None else F.lit("")


def stem_topic(file_name: Column, rules: Rules) -> Column:
    """Topic from a file stem such as ``2025年5月_京东_口臭``: the last piece
    after splitting on ``_ - —`` when the stem holds a name marker."""
    stem = F.when(file_name.contains("."), F.regexp_extract(file_name, r"(?s)^(.*)\.[^.]*$", 1)).otherwise(file_name)
    lowered = F.lower(stem)
    has_marker = F.lit(False)
    for m in rules.markers:
        if m.kind == "name":
            has_marker = has_marker | lowered.contains(m.marker.lower())
    pieces = F.split(F.translate(stem, "_—", "--"), "-")
    return F.when(has_marker & (F.size(pieces) > 1), display_form(F.element_at(pieces, -1))).otherwise(F.lit(""))


def schema_hits(sample_keys: Column, rules: Rules, platform: str) -> Column:
    """Number of distinct schema markers of a platform whose match key is
    among the sample's keys."""
    seen: dict[str, str] = {}
    for m in rules.markers_of(platform, "schema"):
        seen.setdefault(m.marker, m.key)
    if not seen:
        return F.lit(0)
    hits = [F.when(F.array_contains(sample_keys, F.lit(k)), 1).otherwise(0) for k in seen.values()]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total.cast("int")


def schema_verdict(jd_hits: Column, douyin_hits: Column) -> tuple[Column, Column]:
    """(winner, confidence): a platform with at least 3 hits and strictly
    more than the other; confidence min(0.95, 0.55 + 0.08 per hit)."""
    winner = F.when((jd_hits >= 3) & (jd_hits > douyin_hits), F.lit("jd")).when(
        (douyin_hits >= 3) & (douyin_hits > jd_hits), F.lit("douyin")
    )
    hits = F.when(winner == "jd", jd_hits).when(winner == "douyin", douyin_hits)
    confidence = F.least(F.lit(0.95), F.lit(0.55) + hits * F.lit(0.08))
    return winner, F.when(winner.isNotNull(), confidence)


def sample_keys(sample_texts: Column) -> Column:
    from ..functions.text import display_array

    return F.array_distinct(F.transform(display_array(sample_texts), key_of_display))


__all__ = [
    "name_platform",
    "folder_topic",
    "stem_topic",
    "schema_hits",
    "schema_verdict",
    "sample_keys",
]
