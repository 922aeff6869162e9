"""A weighted finite-state grammar for detecting abusive clauses.

Five small deterministic transducers read a sentence as a sequence of token roles. The first two recognise insults and
threats and relabel the final token of each match as ``ABUSE``. The other three weight the match by its context: whom it
addresses, whether it is negated, and whether it is only quoted. They are composed into a single transition table, with
their weights multiplied.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum, auto
from functools import cache


class Role(IntEnum):
    WORD = 0
    INSULT = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    HARM = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    ABUSE = auto()


# Lower-case words and punctuation by role, in English, German, French and Spanish.
# Additional insults are learned from labelled documents.
ROLE_WORDS = {
    Role.INSULT: """
        bastard coward creep dumb fool freak idiot idiots imbecile jerk liar loser losers moron morons scum stupid ugly
        abschaum blöd depp dumm dummkopf trottel versager
        abruti connard crétin idiote imbécile ordure stupide
        estúpida estúpido idiota imbécil tonta tonto""",
    Role.INTENSIFIER: "absolute bloody complete damn filthy such total utter verdammter espèce maldito pedazo",
    Role.INTENT: "deserve gonna going i'll should we'll will werde werden allons vais vamos voy",
    Role.HARM: """
        destroy hurt kill murder shoot stab strangle torture
        erschießen töten umbringen
        frapper tuer
        golpear matar matarte""",
    Role.TARGET: "you you're your yourself dein dich dir toi tu vous eres tú usted ustedes",
    Role.NEGATION: "aren't don't isn't never no not wasn't won't wouldn't kein keine nicht nie jamais pas nunca",
    Role.REPORT: "called calls claimed quoted said says wrote nannte sagte schrieb dit traité dijo escribió llamó",
    Role.QUOTE: '" “ ” „ « »',
    Role.PAUSE: ", ; : but aber mais pero",
    Role.STOP: ". ! ?",
}

INTENSIFIED_WEIGHT = 1.5
ADDRESSED_WEIGHT = 2.0
NEGATED_WEIGHT = 0.1
REPORTED_WEIGHT = 0.3

# Number of subsequent tokens that a trigger of each role applies to.
TRIGGER_WINDOWS = {Role.INTENT: 3, Role.HARM: 2, Role.TARGET: 6, Role.NEGATION: 4}

# Maps (state, input role) to (next state, output role, weight). Every transducer starts in state 0.
Transducer = Callable[[Hashable, Role], tuple[Hashable, Role, float]]


def _update_trigger_window(remaining: int, role: Role, trigger: Role) -> int:
    """Return the number of tokens remaining in the window of this clause's latest ``trigger``."""
    if role in (Role.PAUSE, Role.STOP):
        return 0
    return TRIGGER_WINDOWS[trigger] if role == trigger else max(remaining - 1, 0)


def insult(intensified: Hashable, role: Role) -> tuple[Hashable, Role, float]:
    """Match ``INTENSIFIER? INSULT``. An insult also acts as an intensifier for the next one."""
    if role == Role.INSULT:
        return 1, Role.ABUSE, INTENSIFIED_WEIGHT if intensified else 1.0
    return int(role == Role.INTENSIFIER), role, 1.0


def threat(state: Hashable, role: Role) -> tuple[Hashable, Role, float]:
    """Match ``INTENT? HARM TARGET``. A harm verb without a target, as in "kill a process", is not a threat."""
    intent, harm, has_intent = state or (0, 0, False)
    if role == Role.TARGET and harm:
        return (
            0,
            Role.ABUSE,
            ADDRESSED_WEIGHT * (INTENSIFIED_WEIGHT if has_intent else 1.0),
        )
    has_intent = intent > 0 if role == Role.HARM else has_intent
    intent = _update_trigger_window(intent, role, Role.INTENT)
    harm = _update_trigger_window(harm, role, Role.HARM)
    return (intent, harm, has_intent) if intent or harm else 0, role, 1.0


def target(remaining: Hashable, role: Role) -> tuple[Hashable, Role, float]:
    """Upweight abuse that follows a second-person reference."""
    return (
        _update_trigger_window(remaining, role, Role.TARGET),
        role,
        ADDRESSED_WEIGHT if remaining else 1.0,
    )


def negation(remaining: Hashable, role: Role) -> tuple[Hashable, Role, float]:
    return (
        _update_trigger_window(remaining, role, Role.NEGATION),
        role,
        NEGATED_WEIGHT if remaining else 1.0,
    )


def reported_speech(state: Hashable, role: Role) -> tuple[Hashable, Role, float]:
    """Downweight abuse inside quotes or after a reporting verb, until the quote or the sentence ends."""
    if role == Role.STOP or (role == Role.QUOTE and state == Role.QUOTE):
        return 0, role, 1.0
    opens_span = role == Role.QUOTE or (role == Role.REPORT and not state)
    return role if opens_span else state, role, REPORTED_WEIGHT if state else 1.0


CASCADE = (insult, threat, target, negation, reported_speech)


@cache
def compose(*cascade: Transducer) -> list[list[tuple[int, float]]]:
    """Compose transducers into a table mapping each reachable state and role to (next state, abuse weight)."""
    states = [(0,) * len(cascade)]
    state_ids = {states[0]: 0}
    transitions = []
    for state in states:
        transitions.append([])
        for role in Role:
            next_state, weight = (), 1.0
            for transducer, substate in zip(cascade, state):
                substate, role, factor = transducer(substate, role)
                next_state = (*next_state, substate)
                weight = weight * factor
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            transitions[-1].append(
                (state_ids[next_state], weight if role == Role.ABUSE else 0.0)
            )
    return transitions


def match_clauses(roles: Iterable[int]) -> Iterator[tuple[int, float]]:
    """Yield the index of each token that completes an abusive clause, with the clause's weight."""
    transitions, state = compose(*CASCADE), 0
    for index, role in enumerate(roles):
        state, weight = transitions[state][role]
        if weight:
            yield index, weight
