"""Record-by-record reference implementation of the load, using a different XML parser."""

import re
from collections import defaultdict
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from platemap.schemas import BUSINESS


def expected_rows_after_refresh(
    existing_rows: list[dict], linked_urls: set[str], documents: list[dict]
) -> list[tuple]:
    """Return the ten scalar columns and point coordinates of each business after a refresh."""
    snapshots = defaultdict(list)
    for file in {file["file_id"]: file for file in documents}.values():
        snapshots[file["fetched_at"], file["url"]].append(_parse_records(file["xml"]))
    latest_snapshots = {
        url: files
        for (_, url), files in sorted(snapshots.items())
        if url in linked_urls and None not in files
    }
    rows_by_id = {
        row["id"]: (*(row[name] for name in BUSINESS), *_get_point(row))
        for row in existing_rows
        if row["url"] not in latest_snapshots
    }
    for url, files in sorted(latest_snapshots.items()):
        rows = filter(
            None, (_to_typed_row(record) for records in files for record in records)
        )
        for row in sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        ):
            rows_by_id.setdefault(row[0], (*row, url, row[5], row[4]))
    return list(rows_by_id.values())


def _parse_records(xml):
    try:
        return minidom.parseString(xml or "").getElementsByTagName(
            "EstablishmentDetail"
        )
    except ExpatError:
        return None


def _get_text(node, path):
    for tag in path.split("/"):
        node = next((child for child in node.childNodes if child.nodeName == tag), None)
        if node is None:
            return None
    return "".join(
        child.data for child in node.childNodes if child.nodeName != "#comment"
    )


def _parse_integer(text, bits):
    if (
        re.fullmatch(r"\s*[+-]?\d+\s*", text or "", re.ASCII)
        and -(2**bits) <= int(text) < 2**bits
    ):
        return int(text)
    return None


def _is_valid_coordinate(x, y):
    return x is not None and y is not None and abs(x) <= 180 and abs(y) <= 90


def _get_point(row):
    if row["pt"]:
        return row["pt"]["x"], row["pt"]["y"]
    coordinates = row["longitude"], row["latitude"]
    return coordinates if _is_valid_coordinate(*coordinates) else (None, None)


def _to_typed_row(record):
    business_id = _parse_integer(_get_text(record, "FHRSID"), 63)
    name = _get_text(record, "BusinessName")
    business_type = _get_text(record, "BusinessType")
    if business_id is None or max(len(name or ""), len(business_type or "")) > 180:
        return None
    x = y = None
    if _get_text(record, "Geocode/Longitude") is not None:
        try:
            x, y = (
                float(_get_text(record, f"Geocode/{tag}"))
                for tag in ("Longitude", "Latitude")
            )
        except (TypeError, ValueError):
            return None
        if not _is_valid_coordinate(x, y):
            return None
    tags = ("Hygiene", "Structural", "ConfidenceInManagement")
    scores = [_get_text(record, f"Scores/{tag}") for tag in tags]
    scores = [
        None if scores[1] is None else _parse_integer(score, 15) for score in scores
    ]
    return (
        business_id,
        name,
        business_type,
        _parse_integer(_get_text(record, "RatingValue"), 15),
        y,
        x,
        *scores,
    )
