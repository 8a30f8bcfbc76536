"""JVM-native column expressions for batch and streaming, independent of the session time zone."""
