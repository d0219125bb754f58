"""Reference implementation of the landing rules using Python's csv module, for validating Spark's results."""

import csv
import io
import re
from dataclasses import dataclass

from catalogflow.functions.csv_text import NULL_MARKERS
from catalogflow.schemas import RAW_CATALOG
from tests.helpers import read_table_rows

END = "\x01end of file"

csv.field_size_limit(2**24)


@dataclass
class ParsedCsvFile:
    source: str
    encoding: str
    header: list | None
    records: list
    cut_off: bool

    @property
    def too_long(self):
        return [record for record in self.records if len(record) > len(self.header)]

    @property
    def flaw(self):
        if self.header is None:
            return "no_header"
        return (
            "unclosed_quote"
            if self.cut_off
            else "too_many_fields" if self.too_long else None
        )

    @property
    def loaded(self):
        return self.flaw is None

    def cells(self, column_index):
        padded = (
            record[column_index] if column_index < len(record) else ""
            for record in self.records
        )
        return [None if cell in NULL_MARKERS else cell for cell in padded]

    def rows(self):
        columns = {
            "source": [self.source] * len(self.records),
            "record_no": range(1, len(self.records) + 1),
        }
        for field in RAW_CATALOG:
            cells = self.cells(
                self.header.index(field.name)
                if field.name in self.header
                else len(self.header)
            )
            columns[field.name] = [
                cast_cell(cell, field.dataType.typeName()) for cell in cells
            ]
        return [dict(zip(columns, values)) for values in zip(*columns.values())]


def cast_cell(cell, type_name):
    if cell is None or type_name == "string":
        return cell
    if type_name == "boolean":
        return {"true": True, "false": False}.get(cell.lower())
    if type_name == "long":
        return (
            int(cell)
            if re.fullmatch(r" *[+-]?[0-9]+ *", cell) and -(2**63) <= int(cell) < 2**63
            else None
        )
    try:
        return float(cell) if set(cell) <= set("0123456789+-.eE ") else None
    except ValueError:
        return None


def parse_csv(source, content):
    try:
        text, encoding = content.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        text, encoding = content.decode("latin-1"), "latin1"
    *records, last_record = (
        record
        for record in csv.reader(io.StringIO(f"{text}\n{END}", newline=""))
        if record
    )
    return ParsedCsvFile(
        source,
        encoding,
        records[0] if records else None,
        records[1:],
        cut_off=last_record != [END],
    )


def parse_source_files(files):
    source_files = {
        path: content
        for path, content in files.items()
        if "/" not in path and path.endswith(".csv")
    }
    return {
        path: parse_csv(path.removesuffix(".csv"), content)
        for path, content in source_files.items()
    }


def read_landing_files(data_dir):
    return {
        row["file_path"]: row["content"]
        for row in read_table_rows(data_dir, "landing_files")
    }


def parse_numbered_rows(files):
    return [
        row
        for csv_file in parse_source_files(files).values()
        if csv_file.loaded
        for row in csv_file.rows()
    ]


def raw_rows(files):
    return [
        {name: value for name, value in row.items() if name != "record_no"}
        for row in parse_numbered_rows(files)
    ]


def profile(files):
    parsed = parse_source_files(files)
    report = []
    for path, content in files.items():
        row = dict(
            file_path=path,
            status="skipped" if path in parsed else "ignored",
            byte_count=len(content),
        )
        row.update(
            encoding=None,
            row_count=None,
            column_count=None,
            flaw=parsed[path].flaw if path in parsed else None,
        )
        if path in parsed and parsed[path].loaded:
            csv_file = parsed[path]
            row.update(status="loaded", encoding=csv_file.encoding)
            row.update(
                row_count=len(csv_file.records), column_count=len(csv_file.header)
            )
        report.append(row)
    return report
