"""Tables and jobs for rental property management, built on the library's operators.

Every job takes a SparkSession and the directory of raw Parquet tables, and returns a DataFrame. Jobs that write
data use isolated zones under the shared checkpoint directory. If a job can be expressed in plain SQL, a ``.sql``
file of the same name sits next to it, and the tests verify that both produce the same result.
"""

from tidemark.rentals.tables import (
    INSPECTION,
    LEASE,
    PROPERTY,
    RENTALS,
    RESIDENT,
    WORK_ORDER,
)

__all__ = ["INSPECTION", "LEASE", "PROPERTY", "RENTALS", "RESIDENT", "WORK_ORDER"]
