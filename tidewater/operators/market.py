"""What a market looked like at the moment of a request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import DEFAULT_ROWS_PER_CHUNK, OrderedScan, previous_value
from tidewater.session import materialized


def best_prices(requests: DataFrame, offers: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``request_id, sellers, best_offer_id, best_seller, best_price`` at the time of each request.

    A seller's latest offer of a product replaces its earlier ones. Offers are numbered in order of time within
    their product, so each is current for a range of numbers. Ranges are cut into blocks of 1, 2, 4, ... numbers, which
    are summed up once; a request then reads one block of each size. So a product with many offers and many
    requests never has them paired. Offers without a price are ignored.
    """
    priced = offers.where("price is not null").select(
        "product", F.col("listed_at").alias("at"), F.lit(0).alias("kind"), "offer_id", "seller", "price")
    asked = requests.where("product is not null").select(
        "product", F.col("requested_at").alias("at"), F.lit(1).alias("kind")).distinct()
    scan = OrderedScan(priced.unionByName(asked, allowMissingColumns=True), ["product"], ["at", "kind", "offer_id"],
                       position=F.unix_micros("at"), rows_per_chunk=rows_per_chunk)
    offered = F.sum(1 - F.col("kind"))
    rows = scan.attach(scan.prior_totals(n=(offered, "sum")))
    rows = rows.withColumn("number", F.coalesce("prior_n", F.lit(0)) + offered.over(scan.running())).drop("prior_n")
    numbered = materialized(OrderedScan.finish(rows), "numbered")
    end = (numbered.agg(F.max("number")).first()[0] or 0) + 1
    sizes = range(end.bit_length())

    # Read backwards, the previous offer of a seller is the one that replaces this one.
    scan = OrderedScan(numbered.where("kind = 0").withColumn("back", -F.col("number")), ["product", "seller"], ["back"],
                       rows_per_chunk=rows_per_chunk)
    current = scan.attach(scan.prior_rows(1, ["number"]))
    current = current.withColumn("until", F.coalesce(previous_value(scan, current, "number"), F.lit(end)))
    blocks = []
    for size in sizes:
        first, last = F.shiftright(F.col("number") + ((1 << size) - 1), size), F.shiftright("until", size)
        for block, edge in ((first, first), (last - 1, last)):
            blocks.append(F.when((first < last) & (edge % 2 == 1), F.struct(F.lit(size).alias("size"), block.alias("block"))))
    best = current.select("product", "price", "offer_id", "seller", F.explode(F.array_compact(F.array(*blocks))).alias("b")).groupBy(
        "product", "b.size", "b.block").agg(F.count("*").alias("sellers"), F.min(F.struct("price", "offer_id", "seller")).alias("best"))

    moments = numbered.where("kind = 1").select("product", "at", "number")
    wanted = moments.select("product", "number").distinct().select("product", "number", F.explode(F.array(*[
        F.struct(F.lit(size).alias("size"), F.shiftright("number", size).alias("block")) for size in sizes])).alias("b"))
    answers = wanted.select("product", "number", "b.size", "b.block").join(best, ["product", "size", "block"]).groupBy(
        "product", "number").agg(F.sum("sellers").alias("sellers"), F.min("best").alias("best"))
    answers = moments.join(answers, ["product", "number"]).select("product", F.col("at").alias("requested_at"), "sellers", "best")
    return requests.select("request_id", "product", "requested_at").join(answers, ["product", "requested_at"], "left").select(
        "request_id", F.coalesce("sellers", F.lit(0)).alias("sellers"), F.col("best.offer_id").alias("best_offer_id"),
        F.col("best.seller").alias("best_seller"), F.col("best.price").alias("best_price"))
