"""The customer, employee and product dimensions.

They are written in SQL so that one definition serves both as a DataFrame and as a catalog view.
Raw rows that share an id are assumed to be exact duplicates. Rows with an unmatched city, country
or category are dropped.
"""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.money import PRICE_TYPE

CUSTOMERS_QUERY = """
    SELECT customer_id,
           concat(first_name, ' ', last_name, '-', CAST(customer_id AS string)) AS customer_name,
           city_id, city_name, country_name, address
    FROM (
        -- Grouping by the id, unlike DISTINCT, lets a reader skip the columns it does not use.
        SELECT customer_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
               any_value(city_id) AS city_id, any_value(address) AS address
        FROM {raw_customers}
        GROUP BY customer_id
    )
    JOIN {cities} USING (city_id)
    JOIN {countries} USING (country_id)
"""

PRODUCTS_QUERY = f"""
    SELECT product_id, product_name, CAST(coalesce(price, 0) AS {PRICE_TYPE}) AS price,
           category_name, product_class, resistant, is_allergic, vitality_days
    FROM (SELECT DISTINCT * FROM {{raw_products}})
    JOIN {{categories}} USING (category_id)
"""


def build_employees_query(as_of: date) -> str:
    """Return the employee dimension's SQL. Age is the difference in years, ignoring birthdays."""
    return f"""
        SELECT employee_id,
               concat(first_name, ' ', last_name) AS employee_name,
               CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS gender,
               CAST(hire_date AS date) AS hire_date,
               {as_of.year} - year(birth_date) AS age,
               city_name, country_name
        FROM (SELECT DISTINCT * FROM {{raw_employees}})
        JOIN {{cities}} USING (city_id)
        JOIN {{countries}} USING (country_id)
    """


def build_dim_customers(
    raw_customers: DataFrame, cities: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return customers with location and a ``first last-id`` name (null if any part is null)."""
    return raw_customers.sparkSession.sql(
        CUSTOMERS_QUERY, raw_customers=raw_customers, cities=cities, countries=countries
    )


def dim_employees(
    raw_employees: DataFrame, cities: DataFrame, countries: DataFrame, as_of: date
) -> DataFrame:
    """Return employees with name, gender, hire date, location and age in the year of ``as_of``."""
    return raw_employees.sparkSession.sql(
        build_employees_query(as_of),
        raw_employees=raw_employees,
        cities=cities,
        countries=countries,
    )


def build_dim_products(raw_products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return products with their category and price (four decimal places, 0 if null)."""
    return raw_products.sparkSession.sql(
        PRODUCTS_QUERY, raw_products=raw_products, categories=categories
    )
