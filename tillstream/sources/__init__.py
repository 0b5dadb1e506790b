"""Sources and sinks for order data: topics, versioned tables and the shared workspace directory."""
