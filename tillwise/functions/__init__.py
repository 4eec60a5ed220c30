"""JVM-native column expressions for money, dates, display formatting and random numbers."""
