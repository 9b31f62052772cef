"""Test data builders. All patients, names and diagnoses in the tests are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chartloom.sources.schemas import SOURCE_SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
NOON = datetime(2025, 6, 1, 12)
CSV_HEADER = ",".join(
    column.split()[0] for column in SOURCE_SCHEMAS["concept"].split(", ")
)


def arrow_table(table_name, rows):
    columns = [column.split() for column in SOURCE_SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        list(rows), pa.schema((c, _ARROW_TYPES[t]) for c, t in columns)
    )


def make_source_df(spark, table_name, rows):
    """Create a source table DataFrame from dicts. Omitted columns are null."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), SOURCE_SCHEMAS[table_name]
    )


def write_snapshot(folder, **tables):
    """Write a Parquet snapshot of all source tables. Omitted tables are empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_files(root, text_by_path):
    for path, text in text_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(text, "utf-8")
    return str(root)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls last."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


def coding(*codes, system="terms"):
    return json.dumps([{"system": system, "code": code} for code in codes])


def raw_patient(id, **columns):
    defaults = {
        "resourcetype": "Patient",
        "batch_name": "A",
        "load_date": date(2025, 1, 1),
    }
    return {"id": id, **defaults, **columns}


def raw_condition(id, person=None, code=None, start=None, end=None, **columns):
    return {
        **raw_patient(id, resourcetype="Condition"),
        "subject_reference": person and f"urn:uuid:{person}",
        "code_coding": code and coding(code),
        "onsetdatetime": start and str(start),
        "abatementdatetime": end and str(end),
        **columns,
    }


def patient(id, **fields):
    return {"resourceType": "Patient", "id": id, **fields}


def condition(id, person="p", **fields):
    subject = {"reference": f"urn:uuid:{person}"}
    return {"resourceType": "Condition", "id": id, "subject": subject, **fields}


def encounter(id, person, start, end=None, kind="IMP"):
    fields = {
        "class": {"code": kind},
        "period": {"start": str(start), "end": end and str(end)},
    }
    return condition(id, person, **fields) | {"resourceType": "Encounter"}


def observation(id, person, effective_at, value=None, **fields):
    measurement = {
        "code": {"coding": [{"code": "T"}]},
        "valueQuantity": {"value": value, "unit": "u"},
    }
    base_fields = {
        "resourceType": "Observation",
        "effectiveDateTime": effective_at and str(effective_at),
    }
    return condition(id, person) | base_fields | measurement | fields


def visit_file(file_id, text, batch="A"):
    return {
        "file_id": file_id,
        "batch_name": batch,
        "modified_at": NOON,
        "bundle_json": text,
    }


def bundle(*resources):
    entries = [{"fullUrl": f"urn:uuid:{r.get('id')}", "resource": r} for r in resources]
    return json.dumps({"resourceType": "Bundle", "entry": entries})


def bundle_file(path, text, modified_at=NOON):
    batch = path.split("/")[0]
    return {
        "file_path": path,
        "batch_name": batch,
        "modified_at": modified_at,
        "bundle_json": text,
    }


def landed(path, resource, landed_at=NOON):
    batch, resource_type, _ = path.split("/")
    return {
        "object_path": path,
        "batch_name": batch,
        "resource_type": resource_type,
        "landed_at": landed_at,
        "resource_json": (
            resource if isinstance(resource, str) else json.dumps(resource)
        ),
    }
