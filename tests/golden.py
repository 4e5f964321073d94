"""A tiny hand-worked census extract (made up for the tests) written as Parquet raw tables.

Ten territory rows in municipality 3106200 plus one elsewhere, and seven
tracts' worth of indicators, chosen so that every rule of the model and
reports shows up: leading zeros, decimal commas, a repeated tract whose
areas compete as text, a neighbourhood code in two districts, two codes
sharing a name, missing district and neighbourhood, a zero area, a tract
with no indicators and a row with a blank tract code.
"""

from __future__ import annotations

import copy

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

TERRITORY_COLUMNS = [
    "CD_SETOR",
    "SITUACAO",
    "CD_REGIAO",
    "NM_REGIAO",
    "CD_UF",
    "NM_UF",
    "CD_MUN",
    "NM_MUN",
    "CD_DIST",
    "NM_DIST",
    "CD_SUBDIST",
    "NM_SUBDIST",
    "CD_BAIRRO",
    "NM_BAIRRO",
    "AREA_KM2",
]

# (tract, municipality, district code, district name, neighbourhood code, neighbourhood name, area)
TERRITORY = [
    ("001", "3106200", "R1", "Norte", "B1", "Alfa", "0,5"),
    ("002", "3106200", "R1", "Norte", "B1", "Alfa", "1,5"),
    ("003", "3106200", "R1", "Norte", "B2", "Beta", "9,5"),
    ("003", "3106200", "R1", "Norte", "B2", "Beta", "10,5"),
    ("004", "3106200", "R2", "Sul", "B2", "Beta", "2"),
    ("005", "3106200", "R2", "Sul", "B3", "Beta", "2"),
    ("006", "3106200", "", "", "", "", "0"),
    ("007", "3106200", "R2", "Sul", "B4", "Gama", "1"),
    ("", "3106200", "R3", "Leste", "B5", "Delta", "1"),
    ("999", "9999999", "R9", "Fora", "B9", "Omega", "1"),
]

DEMOGRAPHY_COLUMNS = ["CD_setor", "V01006", "V01007", "V01008"] + [f"V010{i:02d}" for i in range(9, 14)] + [
    f"V010{i}" for i in range(31, 42)
]
INCOME_COLUMNS = ["CD_setor", "V06001", "V06002", "V06003", "V06004", "V06005", "V06006"]
HOUSEHOLD1_COLUMNS = ["CD_setor"] + [f"V0000{i}" for i in range(1, 8)]
HOUSEHOLD2_COLUMNS = ["setor", "V00111", "V00112", "V00199", "V00201", "V00309", "V00310", "V00397", "V00401"]
HOUSEHOLD3_COLUMNS = ["CD_setor", "V00600", "V00601"]
LITERACY_COLUMNS = ["CD_setor", "V00900", "V00901", "V00852", "V00853", "V00854", "V00855", "V00856", "V00857", "V00858"]

# tract: (V01006, V06001, V06004, V06006, V00001, V00309, V00900, V00901); None = no row in that file
INDICATORS = {
    "001": ("100", "10", "1000", "800", "10", "8", "76", "4"),
    "002": ("300", "30", "3000", "2000", "30", "30", "236", "4"),
    "003": ("210", "20", "1500,5", "1000", "20", "10", "150", "10"),
    "004": ("80", "10", "800", "800", "15", "6", "45", "5"),
    "005": ("X", "10", "X", "X", "15", "X", "X", "5"),
    "006": ("40", "25", "600", "500", "25", None, "27", "3"),
    "999": ("500", None, None, None, None, None, None, None),
}


def _row(columns: list[str], values: dict[str, str]) -> tuple:
    return tuple(values.get(c, "") for c in columns)


def golden_tables() -> dict[str, tuple[list[str], list[tuple]]]:
    """Raw table name -> (columns, rows), all values text."""
    setores = []
    for tract, mun, rc, rn, bc, bn, area in TERRITORY:
        values = {
            "CD_SETOR": tract,
            "SITUACAO": "Urbana",
            "CD_REGIAO": "3",
            "NM_REGIAO": "Sudeste",
            "CD_UF": "31",
            "NM_UF": "Estado",
            "CD_MUN": mun,
            "NM_MUN": "Cidade",
            "CD_DIST": mun + "05",
            "NM_DIST": "Cidade",
            "CD_SUBDIST": rc,
            "NM_SUBDIST": rn,
            "CD_BAIRRO": bc,
            "NM_BAIRRO": bn,
            "AREA_KM2": area,
        }
        setores.append(_row(TERRITORY_COLUMNS, values))
    demo, income, hh1, hh2, lit = [], [], [], [], []
    for tract, (pop, heads, mean, median, homes, sewer, can, cannot) in INDICATORS.items():
        demo.append(_row(DEMOGRAPHY_COLUMNS, {"CD_setor": tract, "V01006": pop}))
        if heads is not None:
            income.append(_row(INCOME_COLUMNS, {"CD_setor": tract, "V06001": heads, "V06004": mean, "V06006": median}))
        if homes is not None:
            hh1.append(_row(HOUSEHOLD1_COLUMNS, {"CD_setor": tract, "V00001": homes}))
        if sewer is not None:
            hh2.append(_row(HOUSEHOLD2_COLUMNS, {"setor": tract, "V00309": sewer}))
        if can is not None:
            lit.append(_row(LITERACY_COLUMNS, {"CD_setor": tract, "V00900": can, "V00901": cannot}))
    return {
        "setores": (TERRITORY_COLUMNS, setores),
        "demografia": (DEMOGRAPHY_COLUMNS, demo),
        "domicilio1": (HOUSEHOLD1_COLUMNS, hh1),
        "domicilio2": (HOUSEHOLD2_COLUMNS, hh2),
        "domicilio3": (HOUSEHOLD3_COLUMNS, [_row(HOUSEHOLD3_COLUMNS, {"CD_setor": "001", "V00600": "1"})]),
        "renda_responsavel": (INCOME_COLUMNS, income),
        "alfabetizacao": (LITERACY_COLUMNS, lit),
    }


def write_tables(spark: SparkSession, folder: str, tables: dict[str, tuple[list[str], list[tuple]]]) -> str:
    """Writes each table as ``<folder>/<name>.parquet`` with every column a nullable string."""
    for name, (columns, rows) in tables.items():
        schema = StructType([StructField(c, StringType(), True) for c in columns])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def edited(change) -> dict[str, tuple[list[str], list[tuple]]]:
    """The golden tables after ``change(tables)`` edits a deep copy of them in place."""
    tables = copy.deepcopy(golden_tables())
    tables = {k: (cols, list(rows)) for k, (cols, rows) in tables.items()}
    change(tables)
    return tables


def set_cell(tables, table: str, match: dict[str, str], column: str, value) -> None:
    """Sets ``column`` to ``value`` on every row of ``table`` whose cells equal ``match``."""
    columns, rows = tables[table]
    idx = {c: i for i, c in enumerate(columns)}
    for n, row in enumerate(rows):
        if all(row[idx[k]] == v for k, v in match.items()):
            new = list(row)
            new[idx[column]] = value
            rows[n] = tuple(new)
