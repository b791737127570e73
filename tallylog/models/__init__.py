"""Models of requests, clients and traffic. Features, training and scoring all run on Spark."""
