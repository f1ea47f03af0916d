"""DDL schemas for all inputs. CSV fields are mapped to columns by position."""

_SALES_SCHEMA = """
    sales_id bigint, sales_person_id bigint, customer_id bigint, product_id bigint, quantity bigint,
    discount double, total_price double, sales_date timestamp_ntz, transaction_number string"""

# Schemas with the column types stored in the warehouse.
STANDARD_SCHEMAS = {
    "raw_sales": _SALES_SCHEMA,
    "raw_customers": """
        customer_id bigint, first_name string, middle_initial string, last_name string,
        city_id bigint, address string""",
    "raw_employees": """
        employee_id bigint, first_name string, middle_initial string, last_name string,
        birth_date timestamp_ntz, gender string, city_id bigint, hire_date timestamp_ntz""",
    "raw_products": """
        product_id bigint, product_name string, price double, category_id bigint,
        product_class string, modify_date timestamp_ntz, resistant string, is_allergic string,
        vitality_days double""",
    "categories": "category_id bigint, category_name string",
    "cities": "city_id bigint, city_name string, zipcode string, country_id bigint",
    "countries": "country_id bigint, country_name string, country_code string",
    "sales_deliveries": f"{_SALES_SCHEMA}, record_loaded_at timestamp_ntz",
    "landing_lines": "drop_id bigint, file_name string, line_no bigint, line_text string",
    "receipt_records": "receipt_id bigint, record_json string",
}
# A later full export: customer and product snapshots, plus sales as a diff from the first export.
STANDARD_SCHEMAS |= {
    "later_customers": STANDARD_SCHEMAS["raw_customers"],
    "later_products": STANDARD_SCHEMAS["raw_products"],
    "later_sales_changes": f"{_SALES_SCHEMA}, omitted boolean",
}

# Schemas of the same seven files for consumers limited to 32-bit integers, decimals and dates.
# These are lossy (prices lose their fraction, zip codes their leading zeros), so no model uses them.
NARROW_SCHEMAS = {
    "raw_sales": """
        sales_id int, sales_person_id int, customer_id int, product_id int, quantity int,
        discount decimal(10,2), total_price decimal(10,2), sales_date timestamp_ntz,
        transaction_number string""",
    "raw_customers": """
        customer_id int, first_name string, middle_initial string, last_name string,
        city_id int, address string""",
    "raw_employees": """
        employee_id int, first_name string, middle_initial string, last_name string,
        birth_date date, gender string, city_id int, hire_date date""",
    "raw_products": """
        product_id int, product_name string, price decimal(4,0), category_id int,
        product_class string, modify_date date, resistant string, is_allergic string,
        vitality_days decimal(3,0)""",
    "categories": "category_id int, category_name string",
    "cities": "city_id int, city_name string, zipcode decimal(5,0), country_id int",
    "countries": "country_id int, country_name string, country_code string",
}

ENTITY_TABLES = ("raw_sales", "raw_customers", "raw_employees", "raw_products")
LOOKUP_TABLES = ("categories", "cities", "countries")


def file_name_of(table: str) -> str:
    """Return the name of a table's CSV file in the landing zone."""
    return f"{table.removeprefix('raw_')}.csv"
