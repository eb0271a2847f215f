"""creditlens: credit scoring and rating of firms from annual financial ratios, on Spark.

The library turns delivered ratio filings into a clean "current filings" table,
profiles and correlates the ratios, builds composite credit scores from
principal components and rotated factors, clusters firm-years into ordered
rating classes, trains discriminant and multinomial-logit classifiers, and
reports their errors.  Every function takes and returns Spark DataFrames;
work that grows with the data runs as Spark jobs, and only model-sized
results (a few p x p matrices) reach the driver.
"""

__all__ = ["session", "schema"]
