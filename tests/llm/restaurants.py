"""Reference hierarchical Pitman-Yor bigram model, using the sequential Chinese restaurant process of Teh (2006)."""

import random
from collections import Counter, defaultdict


class UniformBaseDistribution:
    """Base distribution of the root restaurant: uniform over the vocabulary and unaffected by observations."""

    def __init__(self, vocab_size):
        self.dishes = vocab_size

    def chance(self, word):
        return 1 / self.dishes

    def add(self, word):
        pass

    def remove(self, word):
        pass


class Restaurant:
    def __init__(self, discount, strength, parent, rng):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.dice = rng
        self.sizes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def weights(self, word):
        """Return the unnormalized seating weight of each existing table for ``word``, followed by that of a new table."""
        new_table_weight = (
            self.strength + self.discount * self.tables
        ) * self.parent.chance(word)
        return [*(size - self.discount for size in self.sizes[word]), new_table_weight]

    def chance(self, word):
        return sum(self.weights(word)) / (self.strength + self.customers)

    def add(self, word):
        table_sizes = self.sizes[word]
        [table_index] = self.dice.choices(
            range(len(table_sizes) + 1), self.weights(word)
        )
        if table_index == len(table_sizes):
            table_sizes.append(0)
            self.tables += 1
            self.parent.add(word)
        table_sizes[table_index] += 1
        self.customers += 1

    def remove(self, word):
        table_sizes = self.sizes[word]
        [table_index] = self.dice.choices(range(len(table_sizes)), table_sizes)
        table_sizes[table_index] -= 1
        self.customers -= 1
        if not table_sizes[table_index]:
            del table_sizes[table_index]
            self.tables -= 1
            self.parent.remove(word)


def estimate_predictive_probs(train_bigrams, query_bigrams, settings):
    """Return the predictive probability of each (context, word) in ``query_bigrams``, averaged over Gibbs sweeps."""
    rng = random.Random(settings.seed)
    base_distribution = UniformBaseDistribution(
        len({word for _, word in train_bigrams}) + 1
    )
    parent = Restaurant(
        settings.parent_discount, settings.parent_strength, base_distribution, rng
    )
    restaurants = defaultdict(
        lambda: Restaurant(settings.discount, settings.strength, parent, rng)
    )
    for context, word in train_bigrams:
        restaurants[context].add(word)

    mean_probs = Counter()
    for sweep in range(settings.burn_in + settings.samples):
        for context, word in train_bigrams:
            restaurants[context].remove(word)
            restaurants[context].add(word)
        if sweep >= settings.burn_in:
            mean_probs.update(
                {
                    bigram: restaurants[bigram[0]].chance(bigram[1]) / settings.samples
                    for bigram in query_bigrams
                }
            )
    return mean_probs
