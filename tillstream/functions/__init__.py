"""Column expressions for times, money and payloads. All run natively in the JVM, without Python UDFs."""
