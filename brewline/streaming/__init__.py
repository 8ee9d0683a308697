"""The sales feature job as a Structured Streaming query over landing till files."""
