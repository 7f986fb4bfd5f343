"""What operations and accounts do over many days: life cycles, reversals, statements, active and returning senders.

None of these can be added up from the mart's daily rows.  Each collapses the
transactions to one row per key and day (or week) before it looks across days,
so an account or operation that holds a large share of all rows reaches a
single task only as its few days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fxmart.functions.dates import day_of
from fxmart.functions.money import cast_money
from fxmart.schemas import DONE_STATUS

GROUP = ("date_update", "currency_from")
CHARGEBACK_STATUS = "chargeback"


def operation_lifecycle(rows: DataFrame) -> DataFrame:
    """One row per operation of the status log: first and last time, the status it stands in, when it was done or charged back.

    Of several statuses at the last time, the first in code-point order
    counts.  Repeated rows change nothing, so they need not be removed.
    """
    each = rows.groupBy("operation_id", "status").agg(F.min("transaction_dt").alias("first_dt"), F.max("transaction_dt").alias("last_dt"))
    # The time before the epoch grows with age, so the least pair is the latest status.
    latest = F.min(F.struct((F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz") - F.col("last_dt")).alias("age"), "status"))
    return each.groupBy("operation_id").agg(
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        latest["status"].alias("last_status"),
        F.min(F.when(F.col("status") == DONE_STATUS, F.col("first_dt"))).alias("done_dt"),
        F.min(F.when(F.col("status") == CHARGEBACK_STATUS, F.col("first_dt"))).alias("chargeback_dt"),
        F.count(F.lit(1)).alias("n_statuses"),
    )


def net_of_chargebacks(converted: DataFrame, rows: DataFrame) -> DataFrame:
    """Mart totals per day and currency, the part that belongs to operations charged back on any day, and the rest.

    ``converted`` are the rows the mart counts, ``rows`` the whole status log.
    A reversal counts on the day of the completed transaction, once however
    many chargebacks its operation has.
    """
    reversed_ids = rows.where(F.col("status") == CHARGEBACK_STATUS).select("operation_id").distinct().withColumn("reversed", F.lit(True))
    marked = converted.join(reversed_ids, "operation_id", "left")
    sums = marked.groupBy(*GROUP).agg(
        F.sum("amount").alias("total"),
        F.coalesce(F.sum(F.when(F.col("reversed"), F.col("amount"))), F.lit(0)).alias("back"),
        F.count(F.lit(1)).alias("cnt_transactions"),
        F.count("reversed").alias("cnt_reversed"),
    )
    return sums.select(
        *GROUP,
        cast_money(F.col("total"), "amount_total").alias("amount_total"),
        cast_money(F.col("back"), "amount_reversed").alias("amount_reversed"),
        cast_money(F.col("total") - F.col("back"), "amount_net").alias("amount_net"),
        "cnt_transactions",
        "cnt_reversed",
    )


def sender_retention(eligible: DataFrame) -> DataFrame:
    """Senders by the week of their first payment, and how many of them pay again in each week up to the last.

    Weeks start on Monday and appear even when no sender of the cohort is
    active.  Repeated rows change nothing.
    """
    week = F.trunc(day_of("transaction_dt"), "week")
    senders = eligible.groupBy("account_number_from").agg(F.collect_set(week).alias("weeks"))
    active = senders.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("n"))
    cohorts = counts.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("active"), F.max("week").alias("last_week")
    )
    # A row per cohort is left, so all of them fit one task.
    known = cohorts.withColumn("end", F.max("last_week").over(W.partitionBy(F.lit(0))))
    ahead = known.withColumn("week_no", F.explode(F.sequence(F.lit(0), (F.datediff("end", "cohort_week") / 7).cast("int"))))
    in_week = F.try_element_at("active", F.date_add("cohort_week", F.col("week_no") * 7))
    return ahead.select(
        "cohort_week",
        F.col("week_no").cast("bigint").alias("week_no"),
        F.col("active")[F.col("cohort_week")].alias("cohort_size"),
        F.coalesce(in_week, F.lit(0)).alias("active_senders"),
    )


def active_senders(converted: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct senders per day and currency within the last days, for each of the ``periods``.

    A sender counts on every day from one activity until the period is over or
    its next activity takes over, so each day's number is a running sum of
    senders that enter and leave; no set of senders is built for a period.
    """
    days = converted.select("currency_from", "account_number_from", "date_update").distinct()
    following = F.lead("date_update").over(W.partitionBy("currency_from", "account_number_from").orderBy("date_update"))
    spans = days.withColumn("next", following)
    changes = [F.struct(F.col("date_update").alias("day"), F.lit(1).alias("present"), *[F.lit(1).alias(f"n{p}") for p in periods])]
    for p in periods:
        left = F.least(F.date_add("date_update", p), F.col("next"))
        changes.append(F.struct(left.alias("day"), F.lit(0).alias("present"), *[F.lit(-1 if q == p else 0).alias(f"n{q}") for q in periods]))
    moves = spans.select("currency_from", F.inline(F.array(*changes)))
    daily = moves.groupBy("currency_from", "day").agg(F.sum("present").alias("present"), *[F.sum(f"n{p}").alias(f"n{p}") for p in periods])
    so_far = W.partitionBy("currency_from").orderBy("day")
    running = daily.select("currency_from", "day", "present", *[F.sum(f"n{p}").over(so_far).alias(f"senders_{p}d") for p in periods])
    return running.where("present > 0").select(F.col("day").alias("date_update"), "currency_from", *[f"senders_{p}d" for p in periods])


def account_statement(eligible: DataFrame) -> DataFrame:
    """Per account, currency and day: bookings, what came in, what went out, and the balance since the first day.

    Each transaction is booked with its sign on the sender and with the
    opposite sign on the receiver; an account that is both gets both.
    """
    amount = F.col("amount").cast("decimal(20,0)")
    booked = F.array(
        F.struct(F.col("account_number_from").alias("account"), amount.alias("booked")),
        F.struct(F.col("account_number_to").alias("account"), (-amount).alias("booked")),
    )
    bookings = eligible.select("currency_code", day_of("transaction_dt").alias("day"), F.inline(booked))
    keys = ("account", "currency_code", "day")
    total = "decimal(38,0)"
    daily = bookings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_bookings"),
        F.coalesce(F.sum(F.when(F.col("booked") > 0, F.col("booked"))), F.lit(0)).cast(total).alias("amount_in"),
        F.coalesce(F.sum(F.when(F.col("booked") < 0, -F.col("booked"))), F.lit(0)).cast(total).alias("amount_out"),
    )
    balance = F.sum(F.col("amount_in") - F.col("amount_out")).over(W.partitionBy("account", "currency_code").orderBy("day"))
    return daily.select("*", balance.cast(total).alias("closing_balance"))


def operation_backlog(rows: DataFrame) -> DataFrame:
    """Operations per day and status they stand in at the end of it, and since when the longest-waiting one has not moved.

    ``rows`` are dated rows of the status log.  An operation keeps its status
    until a later day has a row of it.  Days without any row are left out.
    """
    age = (F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz") - F.col("transaction_dt")).alias("age")
    daily = rows.groupBy("operation_id", day_of("transaction_dt").alias("day")).agg(
        F.min(F.struct(age, "status"))["status"].alias("status"), F.max("transaction_dt").alias("last_dt")
    )
    following = F.lead("day").over(W.partitionBy("operation_id").orderBy("day"))
    # From here on there is a row per status and pair of days, however many operations there are.
    stays = daily.withColumn("until", following).groupBy("status", "day", "until").agg(
        F.count(F.lit(1)).alias("n"), F.min("last_dt").alias("oldest_dt")
    )

    # A stay holds the oldest operation from the end of all older stays to its own end, so these spans never overlap.
    never = F.lit(dt.date.max)
    until = F.coalesce("until", never)
    older = W.partitionBy("status").orderBy("oldest_dt", "day", until).rowsBetween(W.unboundedPreceding, -1)
    since = F.greatest("day", F.max(until).over(older))
    days = rows.select(F.array_sort(F.collect_set(day_of("transaction_dt")))).scalar()
    first = F.array_position(days, F.col("since"))
    end = F.coalesce(F.array_position(days, F.col("until")), F.size(days) + 1)
    covered = F.slice(days, first.cast("int"), (end - first).cast("int"))
    spans = stays.withColumn("since", since).where(F.col("since") < until)
    waiting = spans.select("status", F.explode(covered).alias("day"), F.lit(0).alias("change"), F.lit(0).alias("n_today"), "oldest_dt")

    no_time = F.lit(None).cast("timestamp_ntz").alias("oldest_dt")
    entered = stays.select("status", "day", F.col("n").alias("change"), F.col("n").alias("n_today"), no_time)
    left = stays.where("until IS NOT NULL").select("status", F.col("until").alias("day"), (-F.col("n")).alias("change"), F.lit(0).alias("n_today"), no_time)
    moves = waiting.unionByName(entered).unionByName(left).groupBy("day", "status").agg(
        F.sum("change").alias("change"), F.sum("n_today").alias("n_today"), F.min("oldest_dt").alias("oldest_dt")
    )
    standing = F.sum("change").over(W.partitionBy("status").orderBy("day"))
    return moves.select("day", "status", standing.alias("n_operations"), "n_today", "oldest_dt").where("n_operations > 0")


def payment_velocity(eligible: DataFrame, period: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Each payment with what its sender did strictly before it.

    ``n_24h`` payments of the sender within the ``period``, ``amount_24h`` of
    those in the same currency, ``previous_dt`` of the latest one at any
    time, and whether the receiver is new to the sender.

    A payment counts from the instant after it until the period is over, so
    both figures are running sums of payments that enter and leave.  They run
    within one hour of a sender, on top of the sums of its earlier hours,
    so a sender with a large share of all payments is spread over many tasks.
    """
    sender, time, amount = "account_number_from", F.col("transaction_dt"), F.col("amount").cast("decimal(38,0)")
    after = time + F.lit(dt.timedelta(microseconds=1))
    kept = ("operation_id", "account_number_to", "amount")
    kind = ", ".join(f"{c}: {eligible.schema[c].dataType.simpleString()}" for c in kept)
    no_payment = F.lit(None).cast(f"struct<{kind}>").alias("payment")
    no_time, nothing = F.lit(None).cast("timestamp_ntz").alias("seen"), F.lit(0).cast("decimal(38,0)").alias("sum")

    events = F.array(
        F.struct(time.alias("time"), F.struct(*kept).alias("payment"), F.lit(0).alias("n"), nothing, no_time),
        F.struct(after.alias("time"), no_payment, F.lit(1).alias("n"), amount.alias("sum"), time.alias("seen")),
        F.struct((after + F.lit(period)).alias("time"), no_payment, F.lit(-1).alias("n"), (-amount).alias("sum"), no_time),
    )
    moves = eligible.select(sender, "currency_code", F.inline(events))
    moves = moves.withColumns({"day": day_of("time"), "hour": F.hour("time")})

    slot = ("day", "hour")
    totals = moves.groupBy(sender, "currency_code", *slot).agg(
        F.min("time").alias("time"), F.sum("n").alias("n"), F.sum("sum").cast("decimal(38,0)").alias("sum"), F.max("seen").alias("seen")
    )
    hours = totals.groupBy(sender, *slot).agg(F.min("time").alias("time"), F.sum("n").alias("n"), F.max("seen").alias("seen"))
    so_far = W.partitionBy(sender).orderBy(*slot).rowsBetween(W.unboundedPreceding, -1)
    in_currency = W.partitionBy(sender, "currency_code").orderBy(*slot).rowsBetween(W.unboundedPreceding, -1)
    no_currency = F.lit(None).cast(eligible.schema["currency_code"].dataType).alias("currency_code")
    brought = hours.select(
        sender, no_currency, "time", no_payment, F.sum("n").over(so_far).alias("n"), nothing, F.max("seen").over(so_far).alias("seen"), *slot
    ).unionByName(
        totals.select(sender, "currency_code", "time", no_payment, F.lit(0).alias("n"), F.sum("sum").over(in_currency).alias("sum"), no_time, *slot)
    )

    before = W.partitionBy(sender, *slot).orderBy("time")
    known = moves.unionByName(brought).select(
        sender, "currency_code", "payment.*", F.col("time").alias("transaction_dt"), F.col("payment").isNotNull().alias("is_payment"),
        F.sum("n").over(before).alias("n_24h"),
        F.sum("sum").over(W.partitionBy(sender, *slot, "currency_code").orderBy("time")).cast("decimal(38,0)").alias("amount_24h"),
        F.max("seen").over(before).alias("previous_dt"),
    )
    pair = [sender, "account_number_to"]
    first = eligible.groupBy(*pair).agg(F.min("transaction_dt").alias("first_dt"))
    return known.where("is_payment").join(first, pair).select(
        "operation_id", *pair, "currency_code", "amount", "transaction_dt",
        "n_24h", "amount_24h", "previous_dt", (F.col("transaction_dt") == F.col("first_dt")).alias("new_receiver"),
    )
