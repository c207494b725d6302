"""Portal labels and catalogue business constants. The Russian strings are data values."""

from datetime import datetime, timezone

# The two procurement laws. Each has its own detail page layout.
LAW_44 = "44-ФЗ"
LAW_223 = "223-ФЗ"
SUPPORTED_LAWS = (LAW_44, LAW_223)

# Stage labels, and the portal's alias for each closed stage.
BIDDING = "Подача заявок"
COMPLETED = "Закупка завершена"
CANCELLED = "Закупка отменена"
STAGE_ALIASES = {
    "Определение поставщика завершено": COMPLETED,
    "Определение поставщика отменено": CANCELLED,
}

# Stage ids used in the catalogue.
BIDDING_ID = 1
COMPLETED_ID = 2
CANCELLED_ID = 3
REVIEW_ID = 5
OPEN_STAGE_IDS = (BIDDING_ID, REVIEW_ID)
CLOSED_STAGE_IDS = (COMPLETED_ID, CANCELLED_ID)

# Procurement methods: the three families a search can filter on, plus "other".
METHOD_FAMILIES = ("Электронный аукцион", "Запрос котировок", "Открытый конкурс")
OTHER_METHOD = "Прочие"

# Search phrases for the daily load.
STANDING_PHRASES = ("сайт", "разработка сайта", "мобильное приложение")

# Product classifier (OKPD2) code prefix for IT services.
IT_CODE_PREFIX = "62.0"

PORTAL_URL = "https://portal.example"
DOCUMENT_PREFIX = "docs/"
STALE_AFTER_DAYS = 60
POLL_INTERVAL_HOURS = 12

# Report labels for a missing value and for a rolled-up dimension.
UNKNOWN = "unknown"
ALL = "all"

# Jobs never read the system clock, so runs are reproducible. This timestamp is used when the
# caller does not provide one; the CLI passes the current time instead.
DEFAULT_AS_OF = datetime(2024, 3, 31, 12, tzinfo=timezone.utc)
