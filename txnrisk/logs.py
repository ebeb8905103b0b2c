"""Structured logging with one JSON object per line, in the schema the log reports expect.

Jobs log the event name as the message and pass the event's fields as ``extra``.
"""

import json
import logging
import time

_STANDARD_RECORD_ATTRS = {*vars(logging.makeLogRecord({})), "asctime", "message"}


class JsonFormatter(logging.Formatter):
    """Formats a record as JSON with its timestamp (UTC), level, source, message and extra fields."""

    converter = time.gmtime

    def format(self, record: logging.LogRecord) -> str:
        entry = {
            "asctime": self.formatTime(record),
            "levelname": record.levelname,
            "name": record.name,
            "message": record.getMessage(),
            "filename": record.filename,
            "lineno": record.lineno,
            **{
                key: value
                for key, value in vars(record).items()
                if key not in _STANDARD_RECORD_ATTRS
            },
        }
        if record.exc_info:
            entry["exc_info"] = self.formatException(record.exc_info)
        return json.dumps(entry, default=str)


def configure_json_logging(level: str = "INFO") -> None:
    """Log the library's events to stderr as JSON, unless logging is already configured."""
    handler = logging.StreamHandler()
    handler.setFormatter(JsonFormatter())
    logging.basicConfig(handlers=[handler])
    logging.getLogger("txnrisk").setLevel(level)
