"""Credit analytics for pay-as-you-go loan books, on Apache Spark."""

from tenorbook.book import LoanBook
from tenorbook.options import Options
from tenorbook.session import build_session

__all__ = ["LoanBook", "Options", "build_session"]
