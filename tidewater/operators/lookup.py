"""Price lookup: every seller's offer for each requested product, as a price line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.formatting import price_line


def price_lines(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """One row per matching request and offer (exact product text).

    A few products are requested and offered very often, so the output is a
    many-to-many join on a skewed key; it is planned as a plain equi-join so
    that AQE's skew-join rule splits a hot product across tasks rather than
    broadcasting an offer table that grows with the data.
    """
    r = requests.where(F.col("product").isNotNull()).select("request_id", "product")
    o = offers.where(F.col("price").isNotNull()).select("offer_id", "product", "seller", "price")
    return r.join(o, "product", "inner").select(
        "request_id", "offer_id", "seller", "price", price_line().alias("line"))
