"""A small world in which every row exercises one rule. All companies and addresses are made up for the tests."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sitelink.schemas import AUDITS, DOCUMENTS, SITES, Source

TODAY = date(2025, 1, 1)
LOADED_AT = datetime(2024, 12, 31, tzinfo=UTC)


def site_id(number: int | None) -> str | None:
    return None if number is None else f"00000000-0000-0000-0000-{number:012d}"


def site(number, name, address, city, country, **overrides) -> dict:
    site_fields = {
        "siteid": site_id(number),
        "sitename": name,
        "address": address,
        "city": city,
        "country": country,
    }
    return (
        site_fields
        | {"isdeleted": "False", "createdat": "2023-01-01", "updatedat": "2024-03-01"}
        | overrides
    )


def make_document(
    number, doc_type, name, address, city, country, issued_on, **overrides
) -> dict:
    inspected_on = (
        issued_on and (date.fromisoformat(issued_on) - timedelta(days=30)).isoformat()
    )
    date_fields = {
        "inspection_end_date": inspected_on,
        "issue_date": issued_on,
        "last_updated_date": issued_on,
    }
    site_fields = {
        "site_name": name,
        "address_1": address,
        "city": city,
        "country": country,
    }
    return (
        {"certificate_number": number, "document_type": doc_type}
        | site_fields
        | date_fields
        | overrides
    )


def audit(number, name, address, city, country, **overrides) -> dict:
    site_fields = {
        "sitename": name,
        "siteaddress": address,
        "sitecity": city,
        "sitecountry": country,
    }
    return (
        {"auditid": number, "auditdate": "2024-06-01", "standard": "GMP"}
        | site_fields
        | overrides
    )


def make_change(change_id: int, offset_hours: int, row: dict) -> dict:
    return row | {
        "change_id": change_id,
        "_loaded_at": LOADED_AT + timedelta(hours=offset_hours),
    }


ALDER = ("Alder Pharma GmbH", "Lindenweg 12", "Ulm", "Germany")
BIRCH = ("Birch Labs AG", "Lindenweg 12", "Ulm", "Germany")
CEDAR = ("Cedar Biotech Ltd", "7 Mill Road", "Pune", "India")
DOGWOOD = ("Dogwood Logistics BV", "Havenstraat 3", "Utrecht", "Netherlands")
ELM = ("Elm Packaging SAS", "4 Rue Haute", "Lyon", "France")
QUINCE = ("Quince Optics", "Lindenweg 12", "Ulm", "Germany")
EDGE_CASE_ADDRESS = ("1 Edge St", "Cork", "Ireland")

ROWS = {
    SITES: [
        site(1, *ALDER),
        site(2, *BIRCH),
        site(
            3,
            "ALDER  PHARMA GMBH.",
            "Lindenweg 12,",
            "Ulm",
            "Germany",
            updatedat="2023-06-01",
        ),
        site(
            4,
            "Alder Pharma Old",
            *ALDER[1:],
            newentityreferenceid=site_id(1),
            updatedat="2024-09-01",
        ),
        site(5, *CEDAR, isdeleted="True", updatedat="2024-09-01"),
        site(6, *CEDAR),
        site(7, *DOGWOOD),
        site(8, *ELM),
        site(9, *ELM, updatedat=None),
        site(10, "abcxyz", *EDGE_CASE_ADDRESS),
        site(11, "abcxyz", *EDGE_CASE_ADDRESS),
        site(12, "Fir Chemicals", "9 Dock Lane", "Cork", "Ireland", isdeleted=None),
    ],
    DOCUMENTS: [
        make_document("C1", "GMPNC", *ALDER, "2022-05-01"),
        make_document(
            "C2",
            "GMPC",
            "Alder Pharma GmbH & Co. KG",
            "Lindenweg 12",
            "ULM",
            "Germany",
            "2024-05-01",
        ),
        make_document(
            "C3",
            "GMPC",
            "Cedar Biotech Ltd.",
            "7 Mill Road",
            "Mumbai",
            "India",
            "2021-01-10",
        ),
        make_document(
            "C4",
            "GMPNC",
            "Cedar Biotech Limited",
            "7 Mill Rd",
            None,
            "India",
            "2024-07-01",
        ),
        make_document("C5", "GMPC", *QUINCE, "2024-01-15"),
        make_document("C6", "GMPC", "abcde", *EDGE_CASE_ADDRESS, "2024-01-15"),
        make_document("C7", "GMPC", "abcdef", *EDGE_CASE_ADDRESS, "2024-01-16"),
        make_document("C8", "GMPC", *BIRCH, "2024-02-02"),
        make_document("C9", "GMPNC", *BIRCH, "2024-02-02"),
    ],
    AUDITS: [
        audit("A1", *DOGWOOD),
        audit("A2", "Dogwood Logistics", "Havenstraat 3", None, "Netherlands"),
        audit("A3", "Dogwood Logistics", "Havenstraat 3", " ", "Netherlands"),
        audit("A4", "Dogwood Logistics", None, "Utrecht", "Netherlands"),
        audit("A5", "Dogwood Logistics", "Havenstraat 3", "Delft", "Netherlands"),
        audit("A6", "Dogwood Logistics", "Havenstraat 3", "Utrecht", None),
        audit("A7", "Cedar Biotech Ltd", "7 Mill Road", None, None),
        audit("A8", "Labs Birch AG", "12 Lindenweg", "Ulm", "Germany"),
    ],
}


def table(source: Source, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the source's raw schema, or its change schema for change records."""
    schema = (
        source.change_schema if rows and "change_id" in rows[0] else source.raw_schema
    )
    lineage = {
        "_source_file": "export.xlsx",
        "_load_batch_id": site_id(0),
        "_loaded_at": LOADED_AT,
    }
    return pa.Table.from_pylist(
        [lineage | row for row in rows], to_arrow_schema(schema)
    )


def create_source_df(spark, source: Source, rows: list[dict] | None = None):
    return spark.createDataFrame(table(source, ROWS[source] if rows is None else rows))


def create_raw_tables(
    spark, extra_rows: dict[Source, list[dict]] | None = None
) -> dict:
    return {
        source: create_source_df(
            spark, source, rows + (extra_rows or {}).get(source, [])
        )
        for source, rows in ROWS.items()
    }


def write_raw_tables(data_dir: Path) -> None:
    for source, rows in ROWS.items():
        pq.write_table(table(source, rows), data_dir / f"{source.raw_table}.parquet")


def write_change_file(data_dir: Path, source: Source, changes: list[dict]) -> None:
    """Atomically add a Parquet file to the source's change table."""
    table_dir = data_dir / f"{source.change_table}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_name = f"load-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(table(source, changes), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)
