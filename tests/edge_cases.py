"""A small retail dataset in which nearly every row covers an edge case.

All people, addresses and records, including the malformed ones, are synthetic test data.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import write_file
from tillhouse.sources.schemas import (
    ENTITY_TABLES,
    LOOKUP_TABLES,
    STANDARD_SCHEMAS,
    file_name_of,
)

CSV_LINES = {
    "categories": ["1,Fruit", "2,Bread", '3,"Tea, coffee"'],
    "countries": ["1,Northland,NA", "2,Côte d'Est,CE"],
    # Birch references a country id that does not exist.
    "cities": ["1,Alder,00123,1", "2,Birch,20000,9", "3,Alder,00456,2"],
    "raw_customers": [
        "1,Ada,Q,Lane,1,1 Main",
        "1,Ada,Q,Lane,1,1 Main",
        "2,Bo,,,1,2 Main",
        "3,Cy,R,Moss,2,3 Main",
        '6000000000, Éli,,Öz ,3,"""The Loft"", back\\door"',
    ],
    # Two employees with the same name and city, and one with a null city.
    "raw_employees": [
        "1,Dee,A,Fox,1990-12-31 00:00:00,F,1,2015-06-01 23:30:00",
        "2,Dee,B,Fox,1960-01-01 00:00:00,X,1,2016-01-01 00:00:00",
        "3,Gil,,Ash,,m,,",
    ],
    # Pear has a null price, and Ghost references a category id that does not exist.
    "raw_products": [
        "1,Apple,2.5,1,Low,2023-01-01 00:00:00,Weak,False,7",
        "2,Loaf,10.0,2,High,2023-01-01 00:00:00,Weak,True,3",
        "2,Loaf,10.0,2,High,2023-01-01 00:00:00,Weak,True,3",
        "3,Pear,,1,Low,2023-01-01 00:00:00,Weak,False,7",
        "4,Ghost,7.0,9,Low,2024-04-05 03:00:00,Durable,False,0",
        "2000000000005,,1.00005,3,,,,,",
    ],
    "raw_sales": [
        # Sales 1 and 2 span the Saturday/Sunday boundary, and sale 1 totals exactly 2.5.
        "1,1,1,1,1,0.0,0,2024-01-06 23:00:00,T1",
        "2,1,1,1,4,0.2,0,2024-01-07 01:00:00,T2",
        "2,1,1,1,4,0.2,0,2024-01-07 01:00:00,T2",
        "3,2,1,2,2,,0,2024-01-08 12:00:00,T3",
        "4,2,2,3,1,0.1,0,2024-01-08 13:00:00,T4",
        "5,1,3,4,3,0.1,0,2024-01-09 08:00:00,T5",
        "6,1,1,2,1,0.0,0,,T6",
        "7,9,3,2,-1,0.5,0,2024-01-10 10:00:00,T7",
        # In floating point, 0.285 is stored just below the rounding midpoint.
        "8,1,6000000000,2000000000005,300,0.285,0,2024-02-29 23:59:59.999999,t8",
        "9,1,6000000000,1,-1,0.004,0,2024-03-01 00:00:00,T8",
        # This timestamp falls in the DST gap of the session time zone.
        "10,2,6000000000,2,,0.0,,2024-03-10 02:30:00,",
        "11,3,,1,2,1.0,0,2024-02-01 00:00:00,",
        "12,,,,1,0.0,0,2024-02-05 09:00:00,",
        "13,3,77,99,1,0.0,0,2024-02-05 09:00:00,T1",
    ],
    "sales_deliveries": [
        # A date change that leaves a day with no sales, a correction, a duplicated insert,
        # conflicting updates, and a null id.
        "1,1,1,1,1,0.0,0,2024-01-09 07:00:00,T1,2024-03-10 02:30:00",
        "2,1,1,1,5,0.2,0,2024-01-07 01:00:00,T2,2024-03-10 02:30:00",
        "20,1,2,2,1,0.0,0,2024-03-09 10:00:00,T20,2024-03-10 02:30:00",
        "20,1,2,2,1,0.0,0,2024-03-09 10:00:00,T20,2024-03-10 02:30:00",
        "3,2,1,2,7,,0,2024-01-08 12:00:00,T3,2024-03-10 02:30:00",
        "3,2,1,2,7,,1,2024-01-08 12:00:00,T3,2024-03-10 02:30:00",
        ",1,1,1,1,0.0,0,2024-03-09 11:00:00,T21,2024-03-10 02:30:00",
        # Updates that leave customer 2 with no sales, a redelivered sale, a null date filled in,
        # and a date set to null.
        "4,2,1,3,1,0.1,0,2024-01-08 13:00:00,T4,2024-03-11 05:00:00",
        "20,,,2,,,,2024-03-08 10:00:00,,2024-03-11 05:00:00",
        "5,1,3,4,3,0.104,9,2024-01-09 08:00:00,T5,2024-03-11 05:00:00",
        "6,1,1,2,1,0.0,0,2024-01-10 09:00:00,T6,2024-03-11 05:00:00",
        "7,9,3,2,-1,0.5,0,,T7,2024-03-11 05:00:00",
        # A load with no changes to apply.
        "8,1,1,1,1,0.0,0,,T8,2024-03-12 05:00:00",
    ],
    # Ada's city changes, Bo is unchanged, Cy is deleted, and customer 77 arrives late.
    "later_customers": [
        "1,Ada,Q,Lane,3,1 Main",
        "2,Bo,,,1,2 Main",
        *["77,Jo,,Ray,1,"] * 2,
    ],
    # A price change, a category change, an unchanged row, and a null price filled in.
    "later_products": [
        "1,Apple,3.5,1,Low,2023-01-01 00:00:00,Weak,False,7",
        "2,Loaf,10.0,3,High,2023-01-01 00:00:00,Weak,True,3",
        "2000000000005,,1.00005,3,,,,,",
        "3,Pear,4,1,Low,2023-01-01 00:00:00,Weak,False,7",
    ],
    # A correction, an excluded sale, a date set to null, and a duplicated insert.
    "later_sales_changes": [
        "1,1,1,1,2,0.0,0,2024-01-07 09:00:00,T1,false",
        "2,1,1,1,9,0.2,0,2024-01-07 01:00:00,T2,true",
        "3,2,1,2,9,,0,,T3,false",
        *["21,1,77,1,1,0.0,0,2024-04-01 09:00:00,T21,false"] * 2,
    ],
}

LANDED_FILES = {
    (1, "sales.csv"): [
        "any,header",
        *CSV_LINES["raw_sales"][:4],
        "",
        *CSV_LINES["raw_sales"][4:],
    ],
    (1, "customers.csv"): ["header", *CSV_LINES["raw_customers"]],
    (1, "employees.csv"): ["only a header"],
    (1, "README"): ["né here"],
    (2, "sales.csv"): [
        "1,1,1,1,1,0.0,0,2024-01-06 23:00:00,A header that looks like data",
        '30,1,1,1,"2",0.125,99999999.994,2024-01-06 23:00:00.5,"T,30"',
        "31,1,1,1,2,0.0,99999999.995,2024-01-06 23:00:00,T31",
        "32,1,1",
        "33,1,1,1,1,0.0,0,2024-01-06 23:00:00,T33,",
        " ",
        "34,1,1,1,1.5,NaN,0,2024-01-06 23:00:00,T34",
        "35,1,1,1,1,NaN,0,2024-01-06 23:00:00,T35",
        "9223372036854775808,1,1,1,1,0.0,0,2024-01-06 23:00:00,T36",
        "37,1,1,1,1,0.0,0,2023-02-29 23:00:00,T37",
        "38,1,1,1,1,0.0,0,2024-01-06,T38",
        "39, 1,1,1,1,0.0,0,2024-01-06 24:00:00,T39",
        "40,1,1,1,1,0.0,0,2024-01-06 24:00:00,T40",
    ],
    (2, "Products.CSV"): ["header", *CSV_LINES["raw_products"]],
    (2, "customers.csv.tmp"): ["header"],
    (10, "sales.csv"): ["", CSV_LINES["raw_sales"][0], ",,,,,,,,"],
    (10, "products.csv"): ["header", '5,Plum,"3,49",1,Low,,,,'],
    (11, "notes"): ["nothing today"],
}

RECEIPTS = [
    '{"transaction_number":"R1","sales_date":"2024-03-10 02:30:00.5","sales_person_id":1,'
    '"customer":{"customer_id":6000000000},"lines":[{"sales_id":1,"product_id":2,"quantity":3,'
    '"discount":0},{"sales_id":2,"product_id":null,"quantity":-1,"discount":0.125}]}',
    '{"transaction_number":7,"sales_date":"2024-03-10","sales_person_id":"1","customer":"none",'
    '"lines":[{"sales_id":18446744073709551615,"quantity":2.0,"discount":"0.1"},null,5]}',
    '{"transaction_number":"R3","lines":[]}',
    '{"transaction_number":"R4","lines":{"sales_id":4}}',
    '{"transaction_number":"R5","lines":[{"sales_id":5}],"till":',
    '{"lines":[{"sales_id":6}]} and more',
    '[{"lines":[{"sales_id":7}]}]',
    "",
    None,
]


def table(spark: SparkSession, name: str, lines: list[str] | None = None) -> DataFrame:
    """Parse ``lines`` (default: ``CSV_LINES[name]``) with ``from_csv`` and the table's schema."""
    lines_df = spark.createDataFrame(
        [(line,) for line in lines or CSV_LINES[name]], "line string"
    )
    return lines_df.select(
        F.from_csv("line", STANDARD_SCHEMAS[name], {"escape": '"'}).alias("r")
    ).select("r.*")


def write_raw_tables(spark: SparkSession, output_dir: str) -> None:
    """Write all raw tables as Parquet."""
    landing_lines = [
        (*file_key, line_number, line)
        for file_key, lines in LANDED_FILES.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    receipts = [*enumerate(RECEIPTS), (0, RECEIPTS[0])]
    tables = {name: table(spark, name) for name in CSV_LINES}
    tables["landing_lines"] = spark.createDataFrame(
        landing_lines, STANDARD_SCHEMAS["landing_lines"]
    )
    tables["receipt_records"] = spark.createDataFrame(
        receipts, STANDARD_SCHEMAS["receipt_records"]
    )
    for name, df in tables.items():
        df.repartition(2).write.parquet(f"{output_dir}/{name}.parquet")


def write_csv_export(output_dir: Path) -> str:
    """Write the seven entity and lookup tables as a full CSV export."""
    for name in ENTITY_TABLES + LOOKUP_TABLES:
        write_file(output_dir / file_name_of(name), "header", *CSV_LINES[name])
    return str(output_dir)


def write_drops(landing_dir: Path) -> str:
    """Write ``LANDED_FILES`` to the landing directory, with one subdirectory per drop id."""
    for (drop_id, file_name), lines in LANDED_FILES.items():
        write_file(landing_dir / str(drop_id) / file_name, *lines)
    return str(landing_dir)
