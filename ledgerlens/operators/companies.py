"""Company groups: the closure of parent_company links."""

from pyspark.sql import DataFrame

from ledgerlens.session import recursive_sql

_UP = """
WITH RECURSIVE up (company, ancestor_company, distance, path) AS (
  SELECT company, company, 0, array(company) FROM {companies}
  UNION ALL
  SELECT u.company, c.parent_company, u.distance + 1, concat(u.path, array(c.parent_company))
  FROM up u
  JOIN {companies} c ON c.company = u.ancestor_company
  JOIN {companies} p ON p.company = c.parent_company
  WHERE NOT array_contains(u.path, c.parent_company)
)
SELECT ancestor_company, company, CAST(distance AS INT) AS distance FROM up
"""


def company_tree(companies: DataFrame) -> DataFrame:
    """Every company with each ancestor on its parent chain, self at distance 0.

    A chain stops before a missing parent or before repeating a company on a cycle.
    Columns: ancestor_company, company, distance.
    """
    links = companies.select("company", "parent_company").dropDuplicates(["company"])
    return recursive_sql(companies.sparkSession, _UP, companies=links)
