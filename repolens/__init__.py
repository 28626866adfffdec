"""Code metrics and dependency risk for collections of JavaScript and TypeScript repositories, on Spark."""
