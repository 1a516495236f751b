"""Entity-agnostic DataFrame operators that are independent of table storage."""
