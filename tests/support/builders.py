"""Builders for small test inputs. All receipts, products and amounts are synthetic."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark import schemas


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(rows: list[dict], schema: StructType) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), schema)


def write_stream_batch(source_dir: Path, rows: list[dict], schema: StructType) -> Path:
    """Write a new Parquet file to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    path = source_dir / f"part-{len(list(source_dir.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(rows, schema), path)
    return path


def header(code="S1/00001/1/ANA", stamp="02-01-25/07:41:08") -> str:
    return f" : {stamp} {code}"


def item(code="0100", name="TEH BOTOL", units=1, price=5000, discount=0) -> str:
    formatted_amounts = (
        f"{amount:,}".replace(",", ".")
        for amount in (price, discount, units * price - discount)
    )
    return f"{code} {name}\n  #  {units}   {'   '.join(formatted_amounts)}"


def make_discount_line(amount="500") -> str:
    return f"       Potongan :   1 x  -{amount}     -{amount}"


def make_log_bytes(*lines: str) -> bytes:
    return "\n".join([*lines, ""]).encode()


def make_log_rows(contents: dict[str, bytes]) -> list[dict]:
    modified_at = datetime(2025, 6, 1)
    return [
        dict(path=path, modified_at=modified_at, content=data)
        for path, data in contents.items()
    ]


def make_log_files_df(contents: dict[str, bytes]) -> DataFrame:
    return table(make_log_rows(contents), schemas.LOG_FILES)


def make_single_log_df(*lines: str) -> DataFrame:
    return make_log_files_df({"02-20250102.TXT": make_log_bytes(*lines)})


def generate_shop_logs(days: int = 6, seed: int = 0) -> dict[str, bytes]:
    """Generate daily logs with cheap fast-moving, expensive slow-moving and a few excise products."""
    rng = np.random.default_rng(seed)
    catalogue = [
        (f"01{n:02d}", f'MIE, "RASA" \\{n} É', 3000 + 100 * n, 0.8) for n in range(8)
    ]
    catalogue += [
        (f"02{n:02d}", f"PANCI {n}", 150_000 + 5000 * n, 0.1) for n in range(8)
    ]
    catalogue += [
        (f"03{n:02d}", f"KRETEK {n} **", 20_000 * (1 + n), 0.3) for n in range(5)
    ]
    logs = {}
    for day in range(1, days + 1):
        month, lines = day % 3 + 1, []
        for receipt in range(6):
            lines.append(
                header(f"S1/{receipt:05d}/1/ANA", f"{day:02d}-{month:02d}-25/10:00:00")
            )
            for code, name, price, sale_probability in catalogue:
                if rng.random() < sale_probability:
                    lines.append(item(code, name, int(rng.integers(1, 4)), price))
        logs[f"07-2025{month:02d}{day:02d}.TXT"] = make_log_bytes(*lines)
    return logs


def make_upload(upload_id: int, path: str, day: int, content: bytes | None) -> dict:
    return dict(
        upload_id=upload_id,
        path=path,
        uploaded_at=datetime(2025, 7, day),
        content=content,
    )


def line(
    code="0100", receipt="r1", time="2025-01-02 08:00:00", quantity=1, **overrides
) -> dict:
    price = overrides.get("unit_price", 1000)
    return {
        "source_file": "02-20250102.TXT",
        "station": "02",
        "transaction_id": receipt,
        "transaction_uid": receipt,
        "transaction_datetime": datetime.fromisoformat(time),
        "product_code": code,
        "product_name": f"NAME {code}",
        "quantity": quantity,
        "unit_price": price,
        "line_total": quantity * price,
        "line_discount": 0,
        "is_excise": False,
    } | overrides


def lines(*rows: dict) -> DataFrame:
    return table(list(rows), schemas.LINES)


def make_text_line(**overrides) -> dict:
    return {name: str(value) for name, value in line().items()} | overrides


def make_text_lines_df(*rows: dict) -> DataFrame:
    return table(list(rows), schemas.TEXT_LINES)


def make_product(code: str, level: float = 1, cluster: int = 0, **overrides) -> dict:
    """Build a product row with all eight features set to ``level`` unless overridden."""
    row = dict.fromkeys(schemas.PRODUCTS.names, 0) | dict.fromkeys(
        schemas.FEATURES, level
    )
    row |= (
        dict(product_code=code, product_name=f"NAME {code}", is_excise=False)
        | overrides
    )
    return row | dict(
        cluster=cluster, segment_group="excise" if row["is_excise"] else "general"
    )


def products(*rows: dict) -> DataFrame:
    return table(list(rows), schemas.PRODUCTS)


def clustered(*rows: dict) -> DataFrame:
    return table(list(rows), schemas.CLUSTERED_PRODUCTS)


def make_product_blobs(
    sizes: list[int], seed: int = 0, spread: float = 0.25, **overrides
) -> list[dict]:
    """Generate product rows with log-normal features around one random centre per cluster."""
    rng, rows = np.random.default_rng(seed), []
    for cluster, size in enumerate(sizes):
        centre = rng.uniform(3, 10, len(schemas.FEATURES))
        for values in np.exp(centre + rng.normal(0, spread, (size, len(centre)))):
            features = dict(zip(schemas.FEATURES, map(int, values)))
            rows.append(
                make_product(
                    f"{seed}{len(rows):06d}", cluster=cluster, **features | overrides
                )
            )
    return rows


def make_six_product_lines() -> DataFrame:
    """Build eight same-day lines whose features and optimal clusterings are known by enumeration."""
    return lines(
        line("A", "r1", quantity=5),
        line("A", "r2", quantity=3),
        line("B", "r1", unit_price=50_000, is_excise=True),
        line(
            "B",
            "r3",
            unit_price=50_000,
            is_excise=True,
            line_total=48_000,
            line_discount=2000,
        ),
        line("C", "r4", unit_price=2000),
        line("D", "r2", quantity=2, unit_price=8000),
        line("E", "r3", quantity=4, unit_price=3000),
        line("F", "r4", quantity=10, unit_price=500),
    )
