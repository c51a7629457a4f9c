"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import html
import io
import json
import re
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from billflow import schemas
from billflow.queries.sql import render_sql
from tests.helpers import make_arrow_table, connect_duckdb, read_rows


def csv_records(content):
    """Parse CSV content into records character by character. Return None if it is unreadable."""
    try:
        text = content.decode("utf-8-sig")
    except (AttributeError, UnicodeDecodeError):
        return None
    records = []
    fields = [""]
    state = "record start"
    pos = 0
    while pos < len(text):
        lookahead = text[pos : pos + 2]
        token = (
            lookahead
            if lookahead == ('""' if state == "quoted" else "\r\n")
            else text[pos]
        )
        pos += len(token)
        if state == "quoted":
            state = "plain" if token == '"' else "quoted"
            fields[-1] += "" if token == '"' else token[0]
        elif token in ("\n", "\r\n"):
            records = [*records, fields]
            fields = [""]
            state = "record start"
        elif token == ",":
            fields, state = [*fields, ""], "field start"
        elif token == '"' and state != "plain":
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + token, "plain"
    if state == "quoted":
        return None
    return records if state == "record start" else [*records, fields]


def sheet_records(content):
    """Return the active sheet's rows by row number. Supports only the simple test workbooks."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None
    parts = defaultdict(
        str, {name: archive.read(name).decode() for name in archive.namelist()}
    )

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<t\b[^>]*>([^<]*)</t>", xml)))

    workbook_xml = parts["xl/workbook.xml"]
    rel_id = re.findall(r'r:id="(\w+)"', workbook_xml)[
        int(re.search(r'activeTab="(\d)"', workbook_xml)[1])
    ]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]*)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = [
        extract_text(item) for item in parts["xl/sharedStrings.xml"].split("<si>")[1:]
    ]
    rows = defaultdict(lambda: [""] * 11)
    cells = re.findall(
        r'(?s)<c r="([A-K])(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"]
    )
    for column_letter, row_no, attributes, cell_xml in cells:
        value = "".join(re.findall(r"<v>(.*)</v>", cell_xml))
        if not value:
            value = extract_text(cell_xml)
        elif 't="s"' in attributes:
            value = shared_strings[int(value)]
        elif re.search(r's="[12]"', attributes):
            value = str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86400))
            )
        else:
            value = repr(float(value)).removesuffix(".0")
        rows[int(row_no)][ord(column_letter) - ord("A")] = value
    return rows


def read_statements(data_dir, extension):
    """Yield each file with `extension` and its data records by row number (None if unreadable)."""
    for file in read_rows(data_dir, schemas.EXPORT_FILES):
        if not file["file_name"].endswith(extension):
            continue
        records = (csv_records if extension == ".csv" else sheet_records)(
            file["content"]
        )
        if isinstance(records, list):
            records = dict(enumerate(records, start=1))
        yield file, records and {
            n: r for n, r in records.items() if n > schemas.HEADER_RECORD_COUNT
        }


def pad_to_eleven_fields(fields):
    return (fields + [""] * 11)[:11]


def load_files(data_dir, files):
    """Load `read_statements` output. Return the facts as an Arrow table and each file's outcome."""
    bill_rows, rejected_file_ids, outcomes = [], set(), {}
    for file, records in files:
        outcomes[file["file_id"]] = "unreadable" if records is None else "committed"
        for row_no, fields in (records or {}).items():
            bill_rows.append(
                (
                    file["file_id"],
                    row_no,
                    "",
                    file["arrived_at"],
                    *pad_to_eleven_fields(fields),
                )
            )
            if fields[0] and len(fields) < 9:
                rejected_file_ids.add(file["file_id"])

    def run_query(query_name, rows):
        connection = connect_duckdb(
            data_dir, bill_rows=make_arrow_table(schemas.BILL_ROWS, rows)
        )
        return connection.sql(render_sql(query_name)).to_arrow_table()

    validated_rows = run_query("validate_bill_rows", bill_rows).to_pylist()
    rejected_file_ids |= {
        row["file_id"] for row in validated_rows if row["verdict"] == "bad_amount"
    }
    facts = run_query(
        "ingest_bills", [row for row in bill_rows if row[0] not in rejected_file_ids]
    )
    return facts, outcomes | dict.fromkeys(rejected_file_ids, "refused")


def copy_with_replaced_tables(data_dir, output_dir, replacements):
    """Mirror the tables of `data_dir` in `output_dir`, apply `replacements` and return the path."""
    Path(output_dir).mkdir(exist_ok=True)
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in replacements:
            table = pa.Table.from_pylist(replacements[path.stem], pq.read_schema(path))
            pq.write_table(table, Path(output_dir, path.name))
        else:
            Path(output_dir, path.name).symlink_to(path)
    return str(output_dir)


def is_noise(keyword):
    return (
        len(keyword) < 2
        or keyword == "..."
        or bool(re.fullmatch(r"(?a)[\w*-]{2}", keyword))
    )


class ProposalSummary:
    """Expected results of parsing, validating and merging the proposals in a data directory."""

    def __init__(self, data_dir):
        self.taxonomy = {
            row["main_cat"]: row for row in read_rows(data_dir, schemas.TAXONOMY)
        }
        self.names = {
            row["original_name"] for row in read_rows(data_dir, schemas.MERCHANTS)
        }
        self.pins = sorted(
            read_rows(data_dir, schemas.PINS), key=lambda pin: pin["pin_id"]
        )
        self.outcomes = {}
        self.candidates = {}
        self.latest = {}
        self.batches = set()
        for row in sorted(
            read_rows(data_dir, schemas.PROPOSALS), key=lambda r: r["proposal_id"]
        ):
            self.batches.add(row["batch_id"])
            result = self._parse(row["reply"])
            self.outcomes[row["proposal_id"]] = (
                result if isinstance(result, str) else "usable"
            )
            if isinstance(result, list):
                self.candidates[row["proposal_id"]] = result
                self.latest[row["batch_id"], row["stage"]] = row["proposal_id"]
        self.final = sorted(
            proposal_id
            for (_, stage), proposal_id in self.latest.items()
            if stage == "review"
        )

    def _parse(self, reply):
        """Parse a reply into (label, position, keyword) tuples, or return the failure reason."""
        if reply is None:
            return "no_reply"
        if re.fullmatch(r"```.*", reply.strip()):
            return "bad_fence"
        fence_match = re.fullmatch(r"(?s)```[^\n]*\n(?:(.*)```.*|(.*))", reply.strip())
        try:
            document = json.loads(
                fence_match[fence_match.lastindex] if fence_match else reply.strip()
            )
            json.dumps(document, allow_nan=False)
        except ValueError:
            return "bad_json"
        if type(document) is not dict:
            return "bad_shape"
        candidates = []
        for label in filter(self.taxonomy.__contains__, document):
            match document[label]:
                case {"keywords": list(items)}:
                    string_items = [
                        (n, item)
                        for n, item in enumerate(items, 1)
                        if type(item) is str
                    ]
                    candidates += [(label, n, text.strip()) for n, text in string_items]
                case {"keywords": _}:
                    return "bad_shape"
        return candidates

    def screened(self, proposal_ids):
        """Yield (proposal_id, label, position, keyword, verdict) tuples in the order proposed."""
        for proposal_id in proposal_ids:
            candidates = self.candidates[proposal_id]
            for label, position, keyword in candidates:
                violations = {
                    "noise": is_noise(keyword),
                    "not_merchant": keyword not in self.names,
                    "repeat": any(
                        (label, n, keyword) in candidates for n in range(position)
                    ),
                }
                verdict = next(filter(violations.get, violations), "kept")
                yield proposal_id, label, position, keyword, verdict

    def dictionary(self):
        """Return the rebuilt dictionary as a mapping of keyword to (label, origin)."""
        candidates_by_keyword = defaultdict(list)
        for _, label, _, keyword, verdict in self.screened(self.final):
            if verdict == "kept":
                rank = (3, self.taxonomy[label]["conflict_rank"])
                candidates_by_keyword[keyword].append((rank, label, "proposal"))
        for pin in self.pins:
            if pin["main_cat"] in self.taxonomy:
                candidates_by_keyword[pin["keyword"]].append(
                    ((2, -pin["pin_id"]), pin["main_cat"], "pin")
                )
        for keyword, candidates in candidates_by_keyword.items():
            for label, row in self.taxonomy.items():
                if any(
                    pattern is not None and pattern in keyword
                    for pattern in row["patterns"]
                ):
                    rank = (
                        1,
                        row["pattern_rank"] or float("inf"),
                        row["conflict_rank"],
                    )
                    candidates.append((rank, label, "pattern"))
        backfilled = {
            name: ("其他", "backfill")
            for name in self.names
            if name.strip() in self.names and not is_noise(name.strip())
            if all(keyword not in name for keyword in candidates_by_keyword)
        }
        return {
            keyword: min(candidates)[1:]
            for keyword, candidates in candidates_by_keyword.items()
        } | backfilled
