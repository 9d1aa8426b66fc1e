"""The alert job. It writes JSON files to an outbox for a mailer to consume, and sends nothing itself."""

from datetime import datetime

from pyspark.sql import DataFrame

from stockstrata.functions.times import utc_now
from stockstrata.plans import alerts
from stockstrata.sources.tables import AppendTable


def should_alert(low_stock_count: int | None) -> bool:
    return (low_stock_count or 0) > 0


def notify_low_stock(
    outbox: AppendTable,
    products: DataFrame,
    inventory: DataFrame,
    low_stock_count: int | None,
    alert_time: datetime | None = None,
) -> DataFrame:
    """If any stock is low, append one message per low-stock product to the outbox. Return the appended messages."""
    messages = alerts.build_low_stock_messages(
        products, inventory, alert_time or utc_now()
    )
    if not should_alert(low_stock_count):
        return messages.limit(0)
    return outbox.read_after(outbox.append(messages).version - 1)
