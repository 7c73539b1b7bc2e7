"""Character-by-character reference parser for incoming CSV files."""

import ast
import json

from venuemill.schemas import (
    BUSINESS_COLUMNS,
    CLEANED_COLUMNS,
    LISTING_COLUMNS,
    LISTING_KEY,
)


def parse_records(text: str | None) -> list[list[str] | None]:
    """Return the fields of each record, or None for a record with an unterminated quote."""
    text = (text or "").removeprefix("\ufeff")
    records, fields, state = [], [""], "line start"
    for position, character in enumerate(text):
        if state == "quoted":
            if character == '"':
                state = "after quote"
            else:
                fields[-1] += character
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "after quote" else ""
            state = "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "field start"
        elif character == "\n":
            records += [] if state == "line start" else [fields]
            fields, state = [""], "line start"
        elif text[position : position + 2] != "\r\n":
            fields[-1] += character
            state = "bare"
    return records + {"line start": [], "quoted": [None]}.get(state, [fields])


def read_file(
    file: dict, columns=LISTING_COLUMNS, required_columns=LISTING_KEY
) -> tuple[list[dict], dict]:
    """Return a file's valid records along with its status and record counts."""
    counts = {"good_records": 0, "bad_records": 0, "repeated_headers": 0}
    records = parse_records(file["csv_text"])
    if not records:
        return [], counts | {"status": "empty"}
    header, *body = records
    file_columns = [name.lower().replace(" ", "_") for name in header or []]
    if len(set(file_columns)) < len(file_columns) or not set(required_columns) <= set(
        file_columns
    ) <= set(columns):
        return [], counts | {"status": "bad_header"}
    valid_records = []
    for record_no, fields in enumerate(body, 1):
        if fields is None or len(fields) != len(header):
            counts["bad_records"] += 1
        elif fields == header:
            counts["repeated_headers"] += 1
        else:
            counts["good_records"] += 1
            values = dict.fromkeys(columns, "") | dict(zip(file_columns, fields))
            valid_records.append(
                {"file_id": file["file_id"], "record_no": record_no} | values
            )
    return valid_records, counts | {
        "status": (
            "header_only" if not body else "damaged" if counts["bad_records"] else "ok"
        )
    }


def good_records(files: list[dict]) -> list[dict]:
    return [
        record
        for file in sorted(files, key=lambda file: file["file_id"])
        for record in read_file(file)[0]
    ]


def parse_links(text: str) -> list[dict] | None:
    for parse in (json.loads, ast.literal_eval):
        try:
            links = [{"text": None, "url": None} | link for link in parse(text)]
        except (SyntaxError, TypeError, ValueError):
            continue
        if all(
            len(link) == 2
            and all(isinstance(value, str | None) for value in link.values())
            for link in links
        ):
            return links
    return None


def read_stage_records(files: list[dict]) -> list[tuple[dict, list[str]]]:
    """Return (record, file columns) pairs from cleaned and enhanced files, skipping duplicates of earlier files."""
    records, seen_contents = [], set()
    for file in sorted(files, key=lambda file: file["file_id"]):
        valid_records = (
            []
            if file["csv_text"] in seen_contents
            else read_file(file, BUSINESS_COLUMNS, CLEANED_COLUMNS)[0]
        )
        seen_contents.add(file["csv_text"])
        file_columns = (
            [
                name.lower().replace(" ", "_")
                for name in parse_records(file["csv_text"])[0]
            ]
            if valid_records
            else []
        )
        for record in valid_records:
            links = parse_links(record["embedded_links"])
            stage = "enhanced" if len(file_columns) > 12 else "cleaned"
            has_links_error = links is None and record["embedded_links"] != ""
            records.append(
                (
                    record
                    | {
                        "stage": stage,
                        "embedded_links": links,
                        "links_error": has_links_error,
                    },
                    file_columns,
                )
            )
    return records
