"""Source readers. Each parses one input format into string columns matching a contract, or reports why it failed."""
